"""Declared schemas of the five input feeds.

Columns bind by position: CSV readers use these schemas instead of inferring
types, and every feed keeps the column order listed here.
"""

from __future__ import annotations

from pyspark.sql import types as T

ROSTER_SCHEMA = T.StructType([
    T.StructField("HCP_ID", T.StringType(), False),
    T.StructField("Name", T.StringType(), True),
    T.StructField("City", T.StringType(), True),
    T.StructField("State", T.StringType(), True),
    T.StructField("Specialty", T.StringType(), True),
    T.StructField("Employment_Type", T.StringType(), True),
    T.StructField("Status", T.StringType(), True),
    T.StructField("Join_Date", T.DateType(), True),
])

SALES_SCHEMA = T.StructType([
    T.StructField("HCP_ID", T.StringType(), False),
    T.StructField("Week_Start", T.DateType(), True),
    T.StructField("Our_Brand_Sales", T.DoubleType(), True),
    T.StructField("Competitor_Brand_Sales", T.DoubleType(), True),
    T.StructField("Channel", T.StringType(), True),
])

EMAIL_SCHEMA = T.StructType([
    T.StructField("HCP_ID", T.StringType(), False),
    T.StructField("transaction_id", T.StringType(), False),
    T.StructField("event_date", T.TimestampType(), True),
    T.StructField("activity_status", T.StringType(), True),
    T.StructField("campaign_id", T.StringType(), True),
])

CALLS_SCHEMA = T.StructType([
    T.StructField("HCP_ID", T.StringType(), False),
    T.StructField("Date", T.DateType(), True),
    T.StructField("Record_Type", T.StringType(), True),
    T.StructField("Planned_Calls", T.FloatType(), True),
    T.StructField("Actual_Calls", T.FloatType(), True),
    T.StructField("Call_Purpose", T.StringType(), True),
    T.StructField("Quarter", T.StringType(), True),
])

KOL_SCHEMA = T.StructType([
    T.StructField("HCP_ID", T.StringType(), False),
    T.StructField("Event_ID", T.StringType(), False),
    T.StructField("Event_Type", T.StringType(), True),
    T.StructField("Event_Date", T.DateType(), True),
    T.StructField("Title", T.StringType(), True),
    T.StructField("Venue", T.StringType(), True),
])

# Feed name -> declared schema. Feed names are also the stored table names and
# the prefixes of landed CSV drop files (``<feed>_<batch>.csv``).
FEED_SCHEMAS = {
    "hcp_demographics": ROSTER_SCHEMA,
    "sales_weekly": SALES_SCHEMA,
    "email_activity": EMAIL_SCHEMA,
    "calls": CALLS_SCHEMA,
    "kol_events": KOL_SCHEMA,
}

EMAIL_COLUMNS = [f.name for f in EMAIL_SCHEMA.fields]

# Columns of the persona table, in output order.
PERSONA_COLUMNS = [
    "HCP_ID", "Name", "Specialty", "Status", "Join_Date",
    "Total_Our_Sales_24m", "Sales_Score", "Email_Engagement_Score",
    "Call_Attainment_Score", "KOL_Count_24m", "KOL_Score", "tenure_days", "persona",
]

PERSONA_SCHEMA = T.StructType([
    T.StructField("HCP_ID", T.StringType(), True),
    T.StructField("Name", T.StringType(), True),
    T.StructField("Specialty", T.StringType(), True),
    T.StructField("Status", T.StringType(), True),
    T.StructField("Join_Date", T.DateType(), True),
    T.StructField("Total_Our_Sales_24m", T.DoubleType(), True),
    T.StructField("Sales_Score", T.IntegerType(), True),
    T.StructField("Email_Engagement_Score", T.DoubleType(), True),
    T.StructField("Call_Attainment_Score", T.DoubleType(), True),
    T.StructField("KOL_Count_24m", T.LongType(), True),
    T.StructField("KOL_Score", T.IntegerType(), True),
    T.StructField("tenure_days", T.IntegerType(), True),
    T.StructField("persona", T.StringType(), True),
])

# Raw lines of landed CSV drop files.
LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])
