"""The seven built-in migration routes. Routes are declarative, so adding one requires no new logic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tableferry.engines import BIGQUERY, MYSQL, POSTGRESQL, SPANNER, Engine
from tableferry.errors import MigrationError
from tableferry.functions.tolerance import (
    ABS_1E6,
    ABS_1E9,
    ABS_1E9_BOOL,
    REL_1E4,
    TYPED_1E6,
    Tolerance,
)


@dataclass(frozen=True)
class Route:
    """Conventions for migrating data from a source engine to a target engine.

    ``steps`` lists the cleaning steps by type family, and ``kind_steps`` the steps applied afterwards to
    string columns with a declared kind. ``readers`` maps each kind to a reader name. ``sizing`` is the policy
    for sizing text and integer types from the data, and ``tolerance`` is used to compare query results.
    If ``keeps_required`` is false, only primary keys are NOT NULL, regardless of source constraints.
    ``infers_keys`` enables single-column key inference, and ``infers_composite_keys`` adds a composite key fallback.
    """

    name: str
    source_dialect: str
    engine: Engine
    steps: Mapping[str, tuple[str, ...]]
    readers: Mapping[str, str]
    tolerance: Tolerance
    kind_steps: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    sizing: str | None = None
    infers_keys: bool = False
    infers_composite_keys: bool = False
    keeps_required: bool = True


_READERS = {
    "integer": "integer",
    "number": "float",
    "exact_number": "exact_number",
    "date": "date",
    "timestamp": "instant",
    "binary": "hex",
}
_POSTGRESQL_READERS = {**_READERS, "boolean": "zero_or_one"}
_STRICT_READERS = {**_READERS, "boolean": "truthy", "json": "json"}
_MYSQL_READERS = {
    **_READERS,
    "number": "number",
    "timestamp": "wall_clock",
    "boolean": "bit",
}

_WIDENING = {
    **dict.fromkeys(("tinyint", "smallint", "int"), ("widen_integer",)),
    "float": ("widen_float",),
}
_MYSQL_STEPS = {
    "boolean": ("bool_to_bit",),
    "float": ("null_non_finite",),
    "double": ("null_non_finite",),
    "timestamp": ("utc_wall_clock",),
    "nested": ("to_json",),
}
_MYSQL_KIND_STEPS = {"number": ("null_special_float_text",)}
_SPANNER_STEPS = {**_WIDENING, "nested": ("to_json",)}

_BUILTIN_ROUTES = (
    Route(
        "sqlite_to_pg",
        "sqlite",
        POSTGRESQL,
        steps={"string": ("null_empty",)},
        readers=_POSTGRESQL_READERS,
        tolerance=ABS_1E9,
        sizing="buffered",
    ),
    Route(
        "sqlite_to_mysql",
        "sqlite",
        MYSQL,
        steps={**_MYSQL_STEPS, "string": ("null_broad", "drop_carriage_returns")},
        kind_steps=_MYSQL_KIND_STEPS,
        readers=_MYSQL_READERS,
        tolerance=ABS_1E6,
        sizing="buffered",
    ),
    Route(
        "sqlite_to_spanner",
        "sqlite",
        SPANNER,
        steps={**_SPANNER_STEPS, "string": ("null_empty_or_word",)},
        readers=_STRICT_READERS,
        tolerance=ABS_1E9_BOOL,
    ),
    Route(
        "pg_to_mysql",
        "postgresql",
        MYSQL,
        steps={**_MYSQL_STEPS, "string": ("null_marker", "drop_carriage_returns")},
        kind_steps=_MYSQL_KIND_STEPS,
        readers=_MYSQL_READERS,
        tolerance=REL_1E4,
        sizing="text_first",
        keeps_required=False,
    ),
    Route(
        "pg_to_spanner",
        "postgresql",
        SPANNER,
        steps={**_SPANNER_STEPS, "string": ("null_padded_marker",)},
        readers=_STRICT_READERS,
        tolerance=ABS_1E9,
    ),
    Route(
        "pg_to_bigquery",
        "postgresql",
        BIGQUERY,
        steps={**_WIDENING, "string": ("null_padded_marker",)},
        readers=_STRICT_READERS,
        tolerance=TYPED_1E6,
    ),
    Route(
        "bigquery_to_pg",
        "bigquery",
        POSTGRESQL,
        steps={**_WIDENING, "string": ("null_empty",)},
        readers=_POSTGRESQL_READERS,
        tolerance=TYPED_1E6,
        infers_keys=True,
    ),
)

ROUTES = {route.name: route for route in _BUILTIN_ROUTES}


def find_route(route: str | Route) -> Route:
    """Look up a built-in route by name, or return a ``Route`` instance unchanged."""
    if isinstance(route, Route):
        return route
    if route not in ROUTES:
        raise MigrationError(
            f"there is no route {route}; choose one of {', '.join(ROUTES)}"
        )
    return ROUTES[route]
