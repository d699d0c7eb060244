"""Plan registry for the CLI and other callers that look up plans by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shoptrail.plans import (
    behaviour,
    commerce,
    conversion,
    files,
    ingestion,
    learning,
    marts,
    monitoring,
    reports,
    serving,
    streams,
)

PLAN_MODULES = (
    files,
    ingestion,
    monitoring,
    reports,
    marts,
    behaviour,
    commerce,
    conversion,
    streams,
    serving,
    learning,
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in get_public_functions(module).items()
}
