"""Parse job parameters from command-line strings."""

import inspect
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from typing import Any

from starledger.analytics.product_trends import Periods


def get_parameter_parsers(job: Callable) -> dict[str, Callable[[str], Any]]:
    """Map each optional job parameter to its parser, excluding `*_dir` parameters."""
    return {
        name: _PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty and not name.endswith("_dir")
    }


def parse_settings(job: Callable, settings: Iterable[str]) -> dict[str, Any]:
    """Parse NAME=VALUE strings into job keyword arguments. Raise ValueError if any is invalid."""
    parsers, kwargs = get_parameter_parsers(job), {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}, only {list(parsers)}"
            )
        try:
            kwargs[name] = parsers[name](text)
        except ValueError as error:
            raise ValueError(f"{name}: {error}") from error
    return kwargs


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _periods(text: str) -> Periods:
    bounds = [_moment(part) for part in text.split(",")]
    if len(bounds) != len(Periods._fields) or bounds != sorted(set(bounds)):
        raise ValueError(
            f"expected three rising times, START,TURN,END, but got {text!r}"
        )
    return Periods(*bounds)


def _flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, but got {text!r}")
    return text == "true"


_PARSERS = {
    str: str,
    int: int,
    bool: _flag,
    datetime: _moment,
    datetime | None: _moment,
    Periods: _periods,
}
