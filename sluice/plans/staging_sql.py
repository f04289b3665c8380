"""DuckDB SQL stating what a staging run returns, built from an entity's declared types.

The SQL selects the newest version per key with ``row_number`` (ties broken as
the struct maximum does), joins the related tables, conforms each column with
the same rules as the column functions, and drops the rows the staging
contract refuses.  It is a second, independent statement of the staging
semantics for tests, not a way of running staging.
"""

from __future__ import annotations

from ..sources.schemas import DECLARED
from ..spec import Run, Window
from .entities import Entity

# White space as the Unicode White_Space property: ASCII controls 9-13, space, U+0085
# and the Z categories.
_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"


def parse_int(c: str) -> str:
    t = f"(CASE WHEN regexp_full_match({strip(c)}, '{_NUMBER}') THEN {strip(c)} END)"
    def part(i: int) -> str:
        return f"regexp_extract({t}, '{_PARTS}', {i})"

    digits = f"ltrim({part(2)} || {part(3)}, '0')"
    sig = f"rtrim({digits}, '0')"
    e = f"(CASE WHEN {part(4)} = '' THEN 0 ELSE TRY_CAST({part(4)} AS BIGINT) END)"
    k = f"(length({digits}) - length({sig}) + {e} - length({part(3)}))"
    return (f"(CASE WHEN {t} IS NULL THEN NULL WHEN length({sig}) = 0 THEN CAST(0 AS BIGINT) "
            f"WHEN {e} IS NOT NULL AND {k} >= 0 AND length({sig}) + {k} <= 19 "
            f"THEN TRY_CAST({part(1)} || {sig} || repeat('0', CAST(least(greatest({k}, 0), 19) AS INTEGER)) AS BIGINT) END)")


def parse_double(c: str) -> str:
    d = f"(CASE WHEN regexp_full_match({strip(c)}, '{_NUMBER}') THEN TRY_CAST({strip(c)} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def parse_timestamp(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({strip(c)}, '{_TIMESTAMP}') THEN TRY_CAST({strip(c)} AS TIMESTAMP) END)"


def parse_boolean(c: str) -> str:
    t = f"lower({strip(c)})"
    return f"(CASE WHEN {t} IN ('true', '1') THEN TRUE WHEN {t} IN ('false', '0') THEN FALSE END)"


def normalize_point(c: str) -> str:
    h = f"regexp_replace(lower({strip(c)}), '^0x', '')"
    return (f"(CASE WHEN regexp_full_match({h}, '[0-9a-f]{{44}}') "
            f"THEN '0101000020e6100000' || substr({h}, 29, 16) || substr({h}, 13, 16) END)")


def money(c: str) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,2))"


def conform(c: str, declared: str, text: bool) -> str:
    if declared == "STRING":
        return f"NULLIF({strip(c)}, '')"
    if declared == "INT":
        return parse_int(c) if text else f"CAST({c} AS BIGINT)"
    if declared == "FLOAT":
        return parse_double(c) if text else f"(CASE WHEN NOT isnan({c}) THEN {c} END)"
    if declared == "TIMESTAMP":
        return parse_timestamp(c) if text else c
    return parse_boolean(c) if text else c


def _within(c: str, w: Window) -> str:
    return f"coalesce(({c} >= TIMESTAMP '{w.start}' AND {c} < TIMESTAMP '{w.end}'), FALSE)"


def changed(w: Window) -> str:
    return f"({_within('createddate', w)} OR {_within('updateddate', w)})"


def newest_first(columns: list[str]) -> str:
    order = ["coalesce(updateddate, createddate)"] + columns
    return ", ".join(f"{c} DESC NULLS LAST" for c in order)


def _source_columns(table: str) -> list[tuple[str, str]]:
    return [tuple(c.split(" ", 1)) for c in DECLARED[table].split(", ")]


PROJECT_JOINS = """
LEFT JOIN progress_statuses ps ON s.progressreportstatusid = ps.progressreportstatusid
LEFT JOIN (SELECT projectid, integrationareatext, projectstartdate, projectenddate,
             row_number() OVER (PARTITION BY projectid ORDER BY {budget}) AS rn
           FROM budget_request_versions WHERE projectid IS NOT NULL) b ON s.projectid = b.projectid AND b.rn = 1
LEFT JOIN (SELECT projectid, projectbuildingmonthlypaymentid,
             row_number() OVER (PARTITION BY projectid ORDER BY {payment}) AS rn
           FROM monthly_payments WHERE projectid IS NOT NULL) m ON s.projectid = m.projectid AND m.rn = 1
LEFT JOIN (SELECT projectbuildingmonthlypaymentid, gscodedetailid,
             row_number() OVER (PARTITION BY projectbuildingmonthlypaymentid ORDER BY {source}) AS rn
           FROM payment_sources) ms
  ON m.projectbuildingmonthlypaymentid = ms.projectbuildingmonthlypaymentid AND ms.rn = 1
LEFT JOIN gs_code_details g ON ms.gscodedetailid = g.gscodedetailid
""".format(
    budget=newest_first(["integrationareatext", "projectstartdate", "projectenddate", "createddate", "updateddate"]),
    payment=newest_first(["projectbuildingmonthlypaymentid", "createddate", "updateddate"]),
    source=newest_first(["gscodedetailid", "createddate", "updateddate"]),
)

PROJECT_JOINED = {
    "progress_statuses_progressreportstatusid": ("ps.progressreportstatusid", False),
    "progress_statuses_name": ("ps.name", True),
    "budget_request_versions_projectid": ("b.projectid", False),
    "budget_request_versions_integrationareatext": ("b.integrationareatext", True),
    "budget_request_versions_projectstartdate": ("b.projectstartdate", False),
    "budget_request_versions_projectenddate": ("b.projectenddate", False),
    "monthly_payments_projectid": ("m.projectid", False),
    "monthly_payments_projectbuildingmonthlypaymentid": ("m.projectbuildingmonthlypaymentid", False),
    "payment_sources_projectbuildingmonthlypaymentid": ("ms.projectbuildingmonthlypaymentid", False),
    "payment_sources_gscodedetailid": ("ms.gscodedetailid", False),
    "gs_code_details_gscodedetailid": ("g.gscodedetailid", False),
    "gs_code_details_amount": ("g.amount", False),
}

BUDGET_REQUEST_JOINS = ""
BUDGET_REQUEST_JOINED = {
    "project_versions_projectid": (
        "(CASE WHEN s.projectid IN (SELECT projectid FROM project_versions) THEN s.projectid END)", False),
}


def staging_sql(entity: Entity, run: Run, joins: str, joined: dict[str, tuple[str, bool]]) -> str:
    """SQL returning the staging rows of ``entity`` for ``run`` (reprocessing keys from its bad table)."""
    key = entity.keys[0]
    source = _source_columns(entity.source)
    text_columns = {name for name, kind in source if kind == "string"}
    order = newest_first([name for name, _ in source if name != key])
    quarantine = (f"{key} IN (SELECT {key} FROM {entity.bad_table})" if run.reprocess else "FALSE")
    requested, schedule = changed(run.requested_window), changed(run.schedule_window)
    exprs = []
    declared = dict(entity.type_list)
    for name, _ in entity.type_list:
        if name in ("duplicatedcount", "recordstatus"):
            continue
        ref, text = (joined[name] if name in joined else (f"s.{name}", name in text_columns))
        exprs.append(f"{conform(ref, declared[name], text)} AS {name}")
    geometry = set(entity.geometry)
    out = []
    checks = [f"{key} IS NULL", "key_rows > 1"]
    for name, _ in entity.type_list:
        if name in geometry:
            out.append(f"{normalize_point(name)} AS {name}")
        elif name in entity.money:
            out.append(f"{money(name)} AS {name}")
            checks.append(f"({name} IS NOT NULL AND {money(name)} IS NULL)")
        else:
            out.append(name)
    for name, limit in entity.text_limits.items():
        checks.append(f"coalesce(length({name}) > {limit}, FALSE)")
    return f"""
WITH latest AS (
  SELECT *, count(*) OVER (PARTITION BY {key}) AS versions,
         row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM {entity.source}),
s AS (
  SELECT *, {requested} AS in_requested, {schedule} AS in_schedule, {quarantine} AS is_reprocess
  FROM latest WHERE rn = 1),
k AS (
  SELECT s.*, CAST(CASE WHEN versions > 1 THEN versions ELSE 0 END AS BIGINT) AS duplicatedcount,
         CASE WHEN in_requested THEN 'DM' WHEN is_reprocess THEN 'RE' ELSE 'NA' END AS recordstatus
  FROM s WHERE in_requested OR in_schedule OR is_reprocess),
j AS (
  SELECT {", ".join(exprs)}, s.duplicatedcount, s.recordstatus
  FROM k s {joins}),
c AS (SELECT *, count(*) OVER (PARTITION BY {key}) AS key_rows FROM j)
SELECT {", ".join(out)} FROM c
WHERE NOT ({" OR ".join(checks)})
"""


def conformed_sql(table: str, type_list) -> str:
    """SQL returning every row of ``table`` with its declared columns conformed, repeats kept."""
    declared = dict(type_list)
    exprs = []
    for name, kind in _source_columns(table):
        if name in declared:
            exprs.append(f"{conform(name, declared[name], kind == 'string')} AS {name}")
        else:
            exprs.append(name)
    return f"SELECT {', '.join(exprs)} FROM {table}"
