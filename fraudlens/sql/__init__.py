"""DuckDB SQL that states what each query returns, used by the tests as an oracle.

Each ``<query>.sql`` file holds one statement over the raw tables registered as views
under their own names. Shared steps (parsing, de-duplication, cleaning, geolocation)
live in ``common/`` and are prepended as CTEs; a body names the last one it needs in a
``-- with: <cte>`` line. ``@IP(expr)`` and ``@TS(expr)`` expand to the IPv4 and time
parsing rules of the library.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# Shared CTEs in dependency order.
COMMON_CTES = ["parsed", "dedup", "clean", "ranges_ok", "ranges_counted", "keyed", "asof_rows", "enriched"]

_WS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _ip(expr: str) -> str:
    quad = r"(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})"
    parts = f"list_transform(string_split({expr}, '.'), lambda x: TRY_CAST(x AS BIGINT))"
    intpart = f"regexp_replace(regexp_extract({expr}, '^([0-9]+)', 1), '^0+([0-9])', '\\1')"
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{quad}') AND list_max({parts}) <= 255 "
        f"THEN {parts}[1] * 16777216 + {parts}[2] * 65536 + {parts}[3] * 256 + {parts}[4] "
        f"WHEN regexp_full_match({expr}, '[0-9]+(\\.[0-9]+)?') AND length({intpart}) <= 10 "
        f"AND TRY_CAST({intpart} AS BIGINT) <= 4294967295 THEN TRY_CAST({intpart} AS BIGINT) "
        f"ELSE NULL END)"
    )


def _ts(expr: str) -> str:
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
        f"THEN timezone('UTC', TRY_CAST({t} AS TIMESTAMPTZ)) ELSE TRY_CAST({t} AS TIMESTAMP) END)"
    )


def _card_complete() -> str:
    cols = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
    return " AND ".join(f"{c} IS NOT NULL AND lower({c}::VARCHAR) NOT LIKE '%nan%'" for c in cols)


def _expand(sql: str) -> str:
    sql = sql.replace("@FOREST_WALK", (_HERE / "common" / "forest_walk.sql").read_text().strip())
    sql = sql.replace("@TRAINING_ROWS", (_HERE / "common" / "training_rows.sql").read_text().strip())
    sql = sql.replace("@CARD_COMPLETE", _card_complete())
    sql = sql.replace("@WS", _WS)
    sql = re.sub(r"@IP\(([^()]*)\)", lambda m: _ip(m.group(1)), sql)
    sql = re.sub(r"@TS\(([^()]*)\)", lambda m: _ts(m.group(1)), sql)
    return sql


def _read(path: Path) -> str:
    return "\n".join(line for line in path.read_text().splitlines() if not line.startswith("-- with:")).strip()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def oracle(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    path = _HERE / f"{name}.sql"
    text = path.read_text()
    m = re.search(r"^-- with: (\w+)", text, re.M)
    body = _read(path)
    if not m:
        return _expand(body)
    upto = COMMON_CTES.index(m.group(1))
    ctes = [f"{c} AS (\n{_read(_HERE / 'common' / f'{c}.sql')}\n)" for c in COMMON_CTES[: upto + 1]]
    if body.upper().startswith("WITH RECURSIVE "):
        return _expand("WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[len("WITH RECURSIVE "):])
    prelude = "WITH " + ",\n".join(ctes)
    if body.upper().startswith("WITH "):
        return _expand(prelude + ",\n" + body[5:])
    return _expand(prelude + "\n" + body)
