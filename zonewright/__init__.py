"""Mapping-driven, incremental warehouse loads on Apache Spark."""

from zonewright.plans.runner import run_model, run_models, run_with_upstream
from zonewright.plans.spec import ModelSpec
from zonewright.run import Run
from zonewright.session import build_session
from zonewright.sources.warehouse import Environment, Warehouse

__all__ = [
    "Environment",
    "ModelSpec",
    "Run",
    "Warehouse",
    "build_session",
    "run_model",
    "run_models",
    "run_with_upstream",
]
