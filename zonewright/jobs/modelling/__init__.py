"""Mapping staged records onto business models."""
