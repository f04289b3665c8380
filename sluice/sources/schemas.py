"""Declared schemas of the warehouse tables the gate reads.

Reading with a declared schema keeps plans stable and fails fast when a source
changes a column's type.  Times are wall-clock ``timestamp_ntz`` values.
"""

PROJECT_VERSIONS = (
    "projectid bigint, createddate timestamp_ntz, createdby string, updateddate timestamp_ntz, "
    "updatedby string, projectcode string, projectname string, startyear int, endyear int, "
    "istracking boolean, planday int, projectdurationtypeid int, investbudgetamount double, "
    "progressreportstatusid int, responsibleprovinceid int, entitystatusid int, coordinatorname string, "
    "coordinatoremail string, coordinatortel string, needreason string, newpipelength string, "
    "analyzeirr string, approvedate string, isfinish string, projectstartdate timestamp_ntz, "
    "projectenddate timestamp_ntz, location string, startlocation string, endlocation string, polygon string"
)

BUDGET_REQUEST_VERSIONS = (
    "budgetrequestid bigint, createddate timestamp_ntz, createdby string, updateddate timestamp_ntz, "
    "updatedby string, projectid bigint, fiscalyear int, budgetrequested double, isdeleted boolean, "
    "integrationareatext string, requeststatus string, remark string, projectstartdate timestamp_ntz, "
    "projectenddate timestamp_ntz, position string"
)

MONTHLY_PAYMENTS = (
    "projectbuildingmonthlypaymentid bigint, projectid bigint, createddate timestamp_ntz, "
    "updateddate timestamp_ntz, paymentyear int, paymentmonth int, paidamount double"
)

PAYMENT_SOURCES = (
    "projectbuildingmonthlypaymentid bigint, gscodedetailid bigint, createddate timestamp_ntz, "
    "updateddate timestamp_ntz, sourceamount double"
)

GS_CODE_DETAILS = "gscodedetailid bigint, gscode string, amount double, description string"

PROGRESS_STATUSES = "progressreportstatusid int, name string, isactive boolean"

RULE_CATALOG = (
    "testcaseid string, name string, entitylink string, testdefinition string, "
    "parametervalues array<struct<name: string, value: string>>, page int"
)

RULE_DIMENSION = (
    "rule_id string, dataset_id string, business_rule_id string, invalid_condition string, table_name string"
)

BAD_PROJECTS = (
    "projectid bigint, projectcode string, planday int, investbudgetamount double, createddate timestamp_ntz, "
    "updateddate timestamp_ntz, duplicatedcount int, recordstatus string, flag boolean, errordescriptions string"
)

BAD_BUDGET_REQUESTS = (
    "budgetrequestid bigint, projectid bigint, budgetrequested double, createddate timestamp_ntz, "
    "updateddate timestamp_ntz, duplicatedcount int, recordstatus string, flag boolean, errordescriptions string"
)

QUALITY_LEDGER = "uid string, rule_id string, recordcount bigint"

RUN_SUMMARIES = (
    "trigger_id string, trigger_timestamp timestamp_ntz, trigger_type string, reprocess boolean, "
    "ingest_start_date date, ingest_end_date date, ingest_year int, ingest_month int, table_name string, "
    "goodcount bigint, badcount bigint, reprocess_goodcount bigint, reprocess_badcount bigint, "
    "dataset_id string, business_rule_id string, failcount bigint, reprocess_failcount bigint"
)

DECLARED = {
    "project_versions": PROJECT_VERSIONS,
    "budget_request_versions": BUDGET_REQUEST_VERSIONS,
    "monthly_payments": MONTHLY_PAYMENTS,
    "payment_sources": PAYMENT_SOURCES,
    "gs_code_details": GS_CODE_DETAILS,
    "progress_statuses": PROGRESS_STATUSES,
    "rule_catalog": RULE_CATALOG,
    "rule_dimension": RULE_DIMENSION,
    "bad_projects": BAD_PROJECTS,
    "bad_budget_requests": BAD_BUDGET_REQUESTS,
    "quality_ledger": QUALITY_LEDGER,
    "run_summaries": RUN_SUMMARIES,
}
