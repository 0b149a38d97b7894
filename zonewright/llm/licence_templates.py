"""Default notice templates for the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence notice and its label. Key phrases must occur in ``text``; if none are given, the full text is used."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Generic phrases that assign a broad label wherever they occur.
BASE_PHRASES = (
    LicenceTemplate("cc-by", "cc by"),
    LicenceTemplate("gpl", "general public license"),
    LicenceTemplate("reserved", "all rights reserved"),
)

# Short notices and opening sentences of public licences, with labels based on their SPDX identifiers.
NOTICES = (
    LicenceTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("Redistribution and use", "source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution License",
        ("Creative Commons Attribution",),
    ),
    LicenceTemplate("cc-by-nc", "Licensed under CC BY-NC", ("CC BY-NC",)),
    LicenceTemplate("cc-by-nd", "Licensed under CC BY-ND", ("CC BY-ND",)),
    LicenceTemplate("cc-by-sa", "Licensed under CC BY-SA", ("CC BY-SA",)),
    LicenceTemplate(
        "cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)
    ),
    LicenceTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    LicenceTemplate(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        ("GNU General Public License", "version 2"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        ("GNU General Public License", "version 3"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("Permission to use, copy, modify", "with or without fee"),
    ),
    LicenceTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenceTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("Permission is hereby granted", "free of charge", "obtaining a copy"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
)
