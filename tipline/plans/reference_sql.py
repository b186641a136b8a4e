"""Reference SQL for the reports whose result can be stated exactly.

Each ``sql/<report>.sql`` file states a report in plain SQL over the plant
tables registered as views under their own names (DuckDB dialect), written
independently of the Spark plans.  Tests run both and compare.  Files whose
names start with ``_`` are shared fragments; ``{name}`` placeholders are
filled with fragments, other reports or parameters.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def _text(value) -> str:
    return "'" + str(value).replace("'", "''") + "'"


def _values(rows) -> str:
    return "(VALUES " + ", ".join("(" + ", ".join(_text(v) if isinstance(v, str) else repr(v)
                                                  for v in row) + ")" for row in rows) + ")"


def parameters(as_of: dt.datetime, sites, week: int, iso_year, lines, overrides,
               replay: tuple[dt.datetime, dt.datetime]) -> dict[str, str]:
    """Render report parameters as SQL literals; ``replay`` is the first and last instant replayed."""
    params = {
        "as_of": f"TIMESTAMP '{as_of.isoformat(sep=' ')}'",
        "replay_start": f"TIMESTAMP '{replay[0].isoformat(sep=' ')}'",
        "replay_end": f"TIMESTAMP '{replay[1].isoformat(sep=' ')}'",
        "sites_in": "(" + ", ".join(_text(s) for s in sites) + ")",
        "sites_values": _values([(s,) for s in sites]),
        "week": str(int(week)),
        "iso_year_filter": "" if iso_year is None else
        f"AND isoyear(ps.packed_date_time) = {int(iso_year)}",
        "lines_in": "(" + ", ".join(_text(s) for s in lines) + ")",
        "overrides_values": _values(list(overrides) or [("", 0.0)]),
    }
    return params


def render(name: str, params: dict[str, str]) -> str:
    """The SQL text of report ``name`` with every placeholder filled."""
    text = _read(name)
    seen = 0
    while True:
        holes = set(re.findall(r"\{(\w+)\}", text))
        if not holes:
            return text
        seen += 1
        if seen > 10:
            raise ValueError(f"unresolved placeholders in {name}: {sorted(holes)}")
        for hole in holes:
            text = text.replace("{" + hole + "}", _fill(hole, params))


def _fill(hole: str, params: dict[str, str]) -> str:
    if hole in params:
        return params[hole]
    if hole == "change_crates":
        return _read("_change").replace("{prev}", "previous").replace("{cur}", "crates")
    if hole == "change_value":
        return _read("_change").replace("{prev}", "previous").replace("{cur}", "value")
    fragment = f"_{hole}"
    if (SQL_DIR / f"{fragment}.sql").exists():
        return _strip_comment(_read(fragment))
    if (SQL_DIR / f"{hole}.sql").exists():
        return _strip_comment(_read(hole))
    raise KeyError(hole)


def _strip_comment(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
