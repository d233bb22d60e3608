"""Service layouts for yellow and green trip files.

A monthly file binds its fields by position to a fixed column list.  The two
services differ in column order, in the prefix of the timestamp columns
(``tpep_`` for yellow, ``lpep_`` for green) and in two green-only columns.  A
``ServiceSpec`` carries everything a job needs to know about one service so
that no operator hard-codes either layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
}

# Yellow CSV layout, in file order, with Spark types.
YELLOW_COLUMNS = [
    ("VendorID", "string"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "string"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "string"),
    ("DOLocationID", "string"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]

# Green CSV layout, in file order, with Spark types.
GREEN_COLUMNS = [
    ("VendorID", "string"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "string"),
    ("PULocationID", "string"),
    ("DOLocationID", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("congestion_surcharge", "double"),
]


def _struct(columns) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


@dataclass(frozen=True)
class ServiceSpec:
    """Everything that differs between the yellow and green services."""

    name: str
    columns: tuple  # ((name, type), ...) in CSV order
    pickup: str
    dropoff: str

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def layout_schema(self) -> T.StructType:
        """Schema of one file's data columns, in CSV order."""
        return _struct(self.columns)

    @property
    def trips_schema(self) -> T.StructType:
        """Schema of a stored trip table: ``source_file`` then the layout."""
        return T.StructType([T.StructField("source_file", T.StringType(), True)] + self.layout_schema.fields)

    @property
    def keyed_columns(self) -> list[str]:
        """Column order of a loaded (keyed) table."""
        return ["unique_row_id", "filename"] + self.column_names

    @property
    def keyed_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("unique_row_id", T.StringType(), True), T.StructField("filename", T.StringType(), True)]
            + self.layout_schema.fields
        )

    @property
    def key_fields(self) -> list[str]:
        """The seven fields hashed into ``unique_row_id``, in hash order."""
        return ["VendorID", self.pickup, self.dropoff, "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]

    @property
    def header(self) -> str:
        """The header line a file of this service starts with."""
        return ",".join(self.column_names)

    def file_name(self, year: int, month: int) -> str:
        """Name of the monthly file, as delivered (gzipped CSV)."""
        return f"{self.name}_tripdata_{int(year):04d}-{int(month):02d}.csv.gz"


YELLOW = ServiceSpec("yellow", tuple(YELLOW_COLUMNS), "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN = ServiceSpec("green", tuple(GREEN_COLUMNS), "lpep_pickup_datetime", "lpep_dropoff_datetime")
SERVICES = {"yellow": YELLOW, "green": GREEN}


def service(name: str) -> ServiceSpec:
    try:
        return SERVICES[name]
    except KeyError as exc:
        raise ValueError(f"unknown service {name!r}; expected one of {sorted(SERVICES)}") from exc


def service_of_file(file_name: str) -> ServiceSpec:
    """The service whose layout a file uses, from its name prefix."""
    for name, spec in SERVICES.items():
        if file_name.startswith(name + "_"):
            return spec
    raise ValueError(f"cannot tell the service of {file_name!r}")


ZONES_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)
