"""Table schemas and composite keys used throughout the library."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEY = ("team", "resource_category")
RESOURCE_KEY = (*SERIES_KEY, "resource_name")
CHARGE_KEY = ("date", *RESOURCE_KEY)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


COST_SCHEMA = _schema(
    date=DateType(),
    team=StringType(),
    resource_category=StringType(),
    resource_name=StringType(),
    cost=DoubleType(),
    utilization=IntegerType(),
    is_weekend=BooleanType(),
    month=IntegerType(),
    quarter=StringType(),
)
COST_COLUMNS = tuple(COST_SCHEMA.names)

UPDATE_SCHEMA = StructType(
    [*_schema(update_id=LongType(), received_at=TimestampNTZType()), *COST_SCHEMA]
)

INPUT_SCHEMAS = {
    "cost_data": COST_SCHEMA,
    "cost_updates": UPDATE_SCHEMA,
    "cost_files": _schema(
        file_id=LongType(), file_name=StringType(), landed_at=TimestampNTZType()
    ),
    "cost_file_lines": _schema(
        file_id=LongType(), line_no=LongType(), line=StringType()
    ),
    "base_rates": _schema(
        team=StringType(), resource_category=StringType(), monthly_cost=DoubleType()
    ),
    "team_growth": _schema(team=StringType(), annual_growth=DoubleType()),
    "month_factors": _schema(month=LongType(), factor=DoubleType()),
    "weekday_factors": _schema(weekday=LongType(), factor=DoubleType()),
    "planned_events": _schema(
        event_id=LongType(),
        start_date=DateType(),
        end_date=DateType(),
        team=StringType(),
        resource_category=StringType(),
        multiplier=DoubleType(),
    ),
}
