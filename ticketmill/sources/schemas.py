"""Schemas of the tracker's tables, limited to the columns that the jobs use.

Primary keys, user keys and project keys are unique. There are no foreign key constraints: any other
column may be null and any reference may be dangling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "issue": """
        id BIGINT, project BIGINT, issuenum BIGINT,
        issuetype STRING, issuestatus STRING, priority STRING, resolution STRING,
        securitylevel BIGINT, summary STRING, description STRING,
        creator STRING, reporter STRING, assignee STRING, votes BIGINT, watches BIGINT,
        created TIMESTAMP_NTZ, updated TIMESTAMP_NTZ,
        resolutiondate TIMESTAMP_NTZ, duedate TIMESTAMP_NTZ
    """,
    "project": "id BIGINT, pname STRING, pkey STRING",
    "issue_constant": "kind STRING, id STRING, pname STRING, pstyle STRING",
    "security_level": "id BIGINT, levelname STRING",
    "app_user": "user_key STRING, lower_user_name STRING",
    "issue_action": """
        id BIGINT, issueid BIGINT, author STRING,
        created TIMESTAMP_NTZ, updated TIMESTAMP_NTZ, actionbody STRING
    """,
    "issue_label": "issue BIGINT, labeltext STRING",
    "customfield": "id BIGINT, cfname STRING",
    "customfieldoption": "id BIGINT, customvalue STRING",
    "customfieldvalue": """
        issue BIGINT, customfield BIGINT,
        stringvalue STRING, numbervalue DOUBLE, textvalue STRING, datevalue TIMESTAMP_NTZ
    """,
    "changegroup": "id BIGINT, issueid BIGINT, author STRING, created TIMESTAMP_NTZ",
    "changeitem": """
        groupid BIGINT, field STRING,
        oldvalue STRING, oldstring STRING, newvalue STRING, newstring STRING
    """,
}

# Maps each child table of issue to the column that holds the issue id.
ISSUE_ID_COLUMNS = {
    "issue_action": "issueid",
    "issue_label": "issue",
    "customfieldvalue": "issue",
    "changegroup": "issueid",
}

# Join and sort keys that may be skewed, by table.
# A change item gets its issue id from its change group.
SKEWED_COLUMNS = {
    "issue": ["project", "creator", "reporter", "assignee"],
    "issue_action": ["issueid", "author"],
    "issue_label": ["issue", "labeltext"],
    "customfieldvalue": ["issue"],
    "changegroup": ["issueid", "author"],
    "changeitem": ["issueid", "groupid"],
}

SERVICE_ACCOUNT_PREFIX = "svc_"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's declared columns. An uncast NUMERIC id prints as 10100.000."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )
