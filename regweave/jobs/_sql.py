"""Building blocks for the reference SQL (DuckDB dialect) that tests compare the jobs with."""

from __future__ import annotations

from regweave.functions.text import NULL_TOKENS, WHITESPACE

# The white-space set as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def r1(x: str) -> str:
    """Round half-even to one decimal, negative zero cleared."""
    return f"(round_even(({x}) * 10, 0) / 10 + 0.0)"


def d2y(x: str) -> str:
    return r1(f"({x}) / 365.0")


def decimal(x: str) -> str:
    """Plain decimal text (after missing tokens and trimming) as a double, else null."""
    t = strip(f"(CASE WHEN ({x}) IN {TOKENS} THEN NULL ELSE ({x}) END)")
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END)")


def parse_date(x: str) -> str:
    t = strip(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)")


def years_between(later: str, earlier: str) -> str:
    y = r1(f"(epoch_us({later}) - epoch_us({earlier})) / 31556952000000.0")
    return f"(CASE WHEN {y} >= 0 THEN {y} END)"


def reg_id(n: str) -> str:
    return f"(CASE WHEN ({n}) IS NOT NULL THEN 'REG_P' || printf('%06d', CAST({n} AS BIGINT)) END)"


# Registry columns in dictionary order with their SQL types.
REGISTRY_COLUMNS = [
    ("system_patient_id", "VARCHAR"), ("patient_record_id", "VARCHAR"), ("source_project_patient_id", "VARCHAR"),
    ("sex", "VARCHAR"), ("race", "VARCHAR"), ("ethnicity", "VARCHAR"), ("age_first_visit", "DOUBLE"),
    ("age_last_followup", "DOUBLE"), ("last_vital_status", "VARCHAR"), ("age_first_event", "DOUBLE"),
    ("first_event_type", "VARCHAR"), ("age_diagnosis", "DOUBLE"), ("dx_vocab", "VARCHAR"), ("dx_group", "VARCHAR"),
    ("dx_code", "VARCHAR"), ("dx_name", "VARCHAR"), ("metastasis_diagnosis", "VARCHAR"), ("pathimg", "VARCHAR"),
    ("n_pathimg", "BIGINT"), ("source_project", "VARCHAR"), ("data_version", "VARCHAR"), ("upi", "DOUBLE"),
]


def conform_select(available: set[str], renames: dict[str, str] | None = None) -> str:
    """A select list putting a source's columns into registry order and types (absent ones null)."""
    renames = renames or {}
    back = {v: k for k, v in renames.items()}
    parts = []
    for name, typ in REGISTRY_COLUMNS:
        src = back.get(name, name)
        parts.append(f"CAST({src} AS {typ}) AS {name}" if src in available else f"CAST(NULL AS {typ}) AS {name}")
    return ", ".join(parts)
