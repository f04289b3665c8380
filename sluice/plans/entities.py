"""The gated entities, described as data: projects, budget requests, monthly payments and payment sources.

An entity names its source, keys, staging type list, geometry and money
columns, text limits, how its staged rows are enriched, and rules of its own
beside those of the catalogue.  All pipelines run the same operators with these values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..operators.enrich import Hop, join_latest_chain, join_latest_child, join_lookup, prefixed, probe_parent
from ..operators.rules import ColumnRule
from ..sources.tables import Warehouse


@dataclass(frozen=True)
class Entity:
    name: str
    source: str
    keys: tuple[str, ...]
    staging_table: str
    good_table: str
    bad_table: str
    entity_link: str
    # Declared staging types, in staging column order: INT, FLOAT, STRING, TIMESTAMP or BOOLEAN.
    type_list: tuple[tuple[str, str], ...]
    money: tuple[str, ...]
    geometry: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)
    # (selected rows, warehouse, keep) -> enriched rows; ``keep`` may persist reused side tables.
    enrich: Callable[..., DataFrame] | None = None
    rules: tuple[ColumnRule, ...] = ()

    @property
    def staging_columns(self) -> list[str]:
        return [name for name, _ in self.type_list]


# Source columns of a project version with their staging types.
PROJECT_SOURCE_TYPES = (
    ("projectid", "INT"),
    ("createddate", "TIMESTAMP"),
    ("createdby", "STRING"),
    ("updateddate", "TIMESTAMP"),
    ("updatedby", "STRING"),
    ("projectcode", "STRING"),
    ("projectname", "STRING"),
    ("startyear", "INT"),
    ("endyear", "INT"),
    ("istracking", "BOOLEAN"),
    ("planday", "INT"),
    ("projectdurationtypeid", "INT"),
    ("investbudgetamount", "FLOAT"),
    ("progressreportstatusid", "INT"),
    ("responsibleprovinceid", "INT"),
    ("entitystatusid", "INT"),
    ("coordinatorname", "STRING"),
    ("coordinatoremail", "STRING"),
    ("coordinatortel", "STRING"),
    ("needreason", "STRING"),
    ("newpipelength", "INT"),
    ("analyzeirr", "FLOAT"),
    ("approvedate", "TIMESTAMP"),
    ("isfinish", "BOOLEAN"),
    ("projectstartdate", "TIMESTAMP"),
    ("projectenddate", "TIMESTAMP"),
    ("location", "STRING"),
    ("startlocation", "STRING"),
    ("endlocation", "STRING"),
    ("polygon", "STRING"),
)

# Fields a staged project takes from related tables, with their staging types.
PROJECT_JOINED_TYPES = (
    ("progress_statuses_progressreportstatusid", "INT"),
    ("progress_statuses_name", "STRING"),
    ("budget_request_versions_projectid", "INT"),
    ("budget_request_versions_integrationareatext", "STRING"),
    ("budget_request_versions_projectstartdate", "TIMESTAMP"),
    ("budget_request_versions_projectenddate", "TIMESTAMP"),
    ("monthly_payments_projectid", "INT"),
    ("monthly_payments_projectbuildingmonthlypaymentid", "INT"),
    ("payment_sources_projectbuildingmonthlypaymentid", "INT"),
    ("payment_sources_gscodedetailid", "INT"),
    ("gs_code_details_gscodedetailid", "INT"),
    ("gs_code_details_amount", "FLOAT"),
)

STAGING_STATUS_TYPES = (("duplicatedcount", "INT"), ("recordstatus", "STRING"))

# Staging text limits (characters) of the project table.
PROJECT_TEXT_LIMITS = {
    "projectcode": 32,
    "projectname": 256,
    "createdby": 256,
    "updatedby": 256,
    "coordinatorname": 256,
    "progress_statuses_name": 256,
    "coordinatoremail": 64,
    "coordinatortel": 64,
    "needreason": 2048,
    "recordstatus": 32,
}


def enrich_project(staged: DataFrame, wh: Warehouse, keep: Callable[[DataFrame], DataFrame] = lambda d: d) -> DataFrame:
    """Progress status (lookup), newest budget request, and project -> newest payment ->
    its newest funding source -> code detail.

    What a project takes from its related tables is gathered by its key alone, so its full rows are shuffled
    once, and those of a project with very many rows can be split over tasks.
    """
    related = join_latest_child(
        staged.select("projectid").distinct(), "projectid", wh.budget_request_versions, "projectid", "budget_request_versions",
        ["projectid", "integrationareatext", "projectstartdate", "projectenddate"],
    )
    hops = [
        Hop("monthly_payments", wh.monthly_payments, "projectid", "projectid",
            ["projectid", "projectbuildingmonthlypaymentid"]),
        Hop("payment_sources", wh.payment_sources, "monthly_payments_projectbuildingmonthlypaymentid",
            "projectbuildingmonthlypaymentid", ["projectbuildingmonthlypaymentid", "gscodedetailid"]),
        Hop("gs_code_details", wh.gs_code_details, "payment_sources_gscodedetailid", "gscodedetailid",
            ["gscodedetailid", "amount"], latest=False),
    ]
    related = join_latest_chain(related, hops, keep).withColumnRenamed("projectid", "_related_projectid")
    statuses = prefixed(wh.progress_statuses, "progress_statuses", ["progressreportstatusid", "name"])
    rows = join_lookup(staged, statuses, "progressreportstatusid", "progress_statuses_progressreportstatusid")
    return rows.join(related, rows["projectid"] == related["_related_projectid"], "left").drop("_related_projectid")


PROJECT = Entity(
    name="project",
    source="project_versions",
    keys=("projectid",),
    staging_table="stg_project",
    good_table="good_project",
    bad_table="bad_projects",
    entity_link="<#E::table::dqsvc.stagingdb.staging.stg_project>",
    type_list=PROJECT_SOURCE_TYPES + PROJECT_JOINED_TYPES + STAGING_STATUS_TYPES,
    money=("investbudgetamount", "analyzeirr", "gs_code_details_amount"),
    geometry=("location", "startlocation", "endlocation", "polygon"),
    text_limits=PROJECT_TEXT_LIMITS,
    enrich=enrich_project,
)


BUDGET_REQUEST_SOURCE_TYPES = (
    ("budgetrequestid", "INT"),
    ("createddate", "TIMESTAMP"),
    ("createdby", "STRING"),
    ("updateddate", "TIMESTAMP"),
    ("updatedby", "STRING"),
    ("projectid", "INT"),
    ("fiscalyear", "INT"),
    ("budgetrequested", "FLOAT"),
    ("isdeleted", "BOOLEAN"),
    ("integrationareatext", "STRING"),
    ("requeststatus", "STRING"),
    ("remark", "STRING"),
    ("projectstartdate", "TIMESTAMP"),
    ("projectenddate", "TIMESTAMP"),
    ("position", "STRING"),
)

# Staging text limits (characters) of the budget-request table.
BUDGET_REQUEST_TEXT_LIMITS = {
    "integrationareatext": 2048,
    "createdby": 256,
    "updatedby": 256,
    "recordstatus": 32,
}


def enrich_with_owner(
    staged: DataFrame, wh: Warehouse, keep: Callable[[DataFrame], DataFrame] = lambda d: d
) -> DataFrame:
    """Probe the owning project: its id when some project version carries it, else null."""
    return probe_parent(staged, "projectid", wh.project_versions, "projectid", "project_versions_projectid")


BUDGET_REQUEST = Entity(
    name="budget_request",
    source="budget_request_versions",
    keys=("budgetrequestid",),
    staging_table="stg_budget_request",
    good_table="good_budget_request",
    bad_table="bad_budget_requests",
    entity_link="<#E::table::dqsvc.stagingdb.staging.stg_budget_request>",
    type_list=BUDGET_REQUEST_SOURCE_TYPES + (("project_versions_projectid", "INT"),) + STAGING_STATUS_TYPES,
    money=("budgetrequested",),
    geometry=("position",),
    text_limits=BUDGET_REQUEST_TEXT_LIMITS,
    enrich=enrich_with_owner,
)

MONTHLY_PAYMENT = Entity(
    name="monthly_payment",
    source="monthly_payments",
    keys=("projectbuildingmonthlypaymentid",),
    staging_table="stg_monthly_payment",
    good_table="good_monthly_payment",
    bad_table="bad_monthly_payments",
    entity_link="<#E::table::dqsvc.stagingdb.staging.stg_monthly_payment>",
    type_list=(
        ("projectbuildingmonthlypaymentid", "INT"),
        ("projectid", "INT"),
        ("createddate", "TIMESTAMP"),
        ("updateddate", "TIMESTAMP"),
        ("paymentyear", "INT"),
        ("paymentmonth", "INT"),
        ("paidamount", "FLOAT"),
        ("project_versions_projectid", "INT"),
    )
    + STAGING_STATUS_TYPES,
    money=("paidamount",),
    geometry=(),
    enrich=enrich_with_owner,
)

PAYMENT_SOURCE = Entity(
    name="payment_source",
    source="payment_sources",
    keys=("projectbuildingmonthlypaymentid", "gscodedetailid"),
    staging_table="stg_payment_source",
    good_table="good_payment_source",
    bad_table="bad_payment_sources",
    entity_link="<#E::table::dqsvc.stagingdb.staging.stg_payment_source>",
    type_list=(
        ("projectbuildingmonthlypaymentid", "INT"),
        ("gscodedetailid", "INT"),
        ("createddate", "TIMESTAMP"),
        ("updateddate", "TIMESTAMP"),
        ("sourceamount", "FLOAT"),
    )
    + STAGING_STATUS_TYPES,
    money=("sourceamount",),
    geometry=(),
    rules=(
        ColumnRule("PS_UNIQUE", "duplicatedcount > 1"),
        ColumnRule("PS_AMOUNT_NOT_NULL", "sourceamount IS NULL"),
        ColumnRule("PS_AMOUNT_NON_NEGATIVE", "sourceamount < 0"),
    ),
)


_SPARK_TYPES = {
    "INT": T.LongType(),
    "FLOAT": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
}


def staging_schema(entity: Entity) -> T.StructType:
    """The staging table's schema: declared types, money as decimal(18,2)."""
    fields = []
    for name, kind in entity.type_list:
        dtype = T.DecimalType(18, 2) if name in entity.money else _SPARK_TYPES[kind]
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def judged_schema(entity: Entity) -> T.StructType:
    """Good and bad tables: staging columns plus the verdict's flag and descriptions."""
    return T.StructType(
        staging_schema(entity).fields
        + [T.StructField("flag", T.BooleanType()), T.StructField("errordescriptions", T.StringType())]
    )
