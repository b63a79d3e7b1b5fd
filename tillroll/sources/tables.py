"""Declared schemas of the retail and people tables, and the typed reader.

Tables are stored one Parquet dataset per name under a root folder
(``<root>/<name>.parquet``).  Reading with the declared schema skips footer
inference across files and fixes identifier columns as text or integers
exactly as declared, whatever a writer inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "shops": (
        "store_id INT, store_name STRING, phone STRING, email STRING, street STRING, "
        "city STRING, state STRING, zip_code STRING"
    ),
    "staff": (
        "staff_id INT, first_name STRING, last_name STRING, email STRING, phone STRING, "
        "active INT, store_id INT, manager_id INT, title STRING, hire_date DATE"
    ),
    "products": (
        "product_id BIGINT, product_name STRING, brand_name STRING, category_name STRING, "
        "subcategory STRING, model_year INT, list_price DECIMAL(12,2)"
    ),
    "stock_levels": "store_id INT, product_id BIGINT, quantity INT",
    "customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, "
        "street STRING, city STRING, state STRING, zip_code STRING, segment STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "shop_orders": (
        "order_id BIGINT, customer_id BIGINT, store_id INT, staff_id INT, "
        "order_datetime TIMESTAMP_NTZ, status STRING, payment_method STRING, ship_date DATE, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "order_lines": (
        "order_id BIGINT, line_no INT, product_id BIGINT, quantity INT, "
        "list_price DECIMAL(12,2), discount DECIMAL(4,2), loaded_at TIMESTAMP_NTZ"
    ),
    "store_extract": (
        "row_id BIGINT, order_ref STRING, order_date STRING, ship_date STRING, ship_mode STRING, "
        "customer_ref STRING, customer_name STRING, segment STRING, country STRING, city STRING, "
        "state STRING, postal_code STRING, region STRING, product_ref STRING, category STRING, "
        "sub_category STRING, product_name STRING, sales DOUBLE, quantity INT, discount DOUBLE, "
        "profit DOUBLE"
    ),
    "people": (
        "id BIGINT, name STRING, license_id BIGINT, address_number INT, "
        "address_street_name STRING, ssn STRING"
    ),
    "licences": (
        "id BIGINT, age INT, height INT, eye_color STRING, hair_color STRING, gender STRING, "
        "plate_number STRING, car_make STRING, car_model STRING"
    ),
    "gym_members": (
        "id STRING, person_id BIGINT, name STRING, membership_start_date INT, "
        "membership_status STRING"
    ),
    "gym_checkins": (
        "membership_id STRING, check_in_date INT, check_in_time INT, check_out_time INT"
    ),
    "incident_reports": (
        "report_id BIGINT, incident_date INT, incident_type STRING, description STRING, city STRING"
    ),
    "interviews": "person_id BIGINT, transcript STRING, annual_income INT",
    "social_checkins": "person_id BIGINT, event_name STRING, event_date INT",
}

# Case files aren't part of a load, so profiles and views leave them out.
CASE_FILES: tuple[str, ...] = ("incident_reports", "interviews", "social_checkins")
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in CASE_FILES)


def columns_of(name: str) -> list[tuple[str, str]]:
    """(column, lower-case Spark SQL type) pairs of table ``name``, in order."""
    out, depth, current = [], 0, ""
    for ch in SCHEMAS[name] + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            column, kind = current.strip().split(" ", 1)
            out.append((column, kind.strip().lower()))
            current = ""
        else:
            current += ch
    return out

RETAIL_TABLES: tuple[str, ...] = (
    "shops", "staff", "products", "stock_levels", "customers", "shop_orders", "order_lines",
)


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


# A root such as ``catalog:retail`` stands for the tables of that database.
CATALOG = "catalog:"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``, a folder, with its declared schema, or from a database."""
    if root.startswith(CATALOG):
        return spark.table(f"`{root.removeprefix(CATALOG)}`.`{name}`")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Typed, lazy access to the tables under one root folder.

    ``Tables(spark, root).shop_orders`` is a fresh DataFrame over that table;
    nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
