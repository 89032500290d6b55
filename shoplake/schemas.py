"""Schemas for the shop's tables and feeds: column types, constraints, defaults and comments."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(10, 2)
TEXT = StringType()
TIME = TimestampNTZType()
VECTOR = ArrayType(FloatType())

VECTOR_SIZE = 32

# Sentinel for columns that default to the row's load timestamp.
LOAD_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``references`` declares a foreign key to the named table's ``id``."""

    name: str
    dtype: DataType
    required: bool = False
    max_length: int | None = None
    default: object = None
    references: str | None = None
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first column is the primary key.

    A ``serial`` key is generated at load time. ``unique`` names a source-supplied column
    whose non-null values must be unique.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    serial: bool = False
    unique: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied_fields(self) -> tuple[Field, ...]:
        """The fields an insert may supply: all except a serial key."""
        return self.fields[1:] if self.serial else self.fields

    @property
    def required_columns(self) -> list[str]:
        """The columns for which an insert must supply a value."""
        return [field.name for field in self.supplied_fields if field.required]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    field.name,
                    field.dtype,
                    metadata={"comment": field.comment} if field.comment else {},
                )
                for field in self.fields
            ]
        )


CATEGORIES = TableSpec(
    "categories",
    "Listed product categories",
    (
        Field("id", BIGINT, required=True),
        Field("name", TEXT, required=True, max_length=50),
        Field("description", TEXT),
        Field("active", BOOLEAN, default=True),
    ),
    serial=True,
    unique="name",
)

PRODUCTS = TableSpec(
    "products",
    "The product catalogue",
    (
        Field("id", BIGINT, required=True),
        Field("name", TEXT, required=True, max_length=100),
        Field("category", TEXT, max_length=50),
        Field("price", MONEY, comment="List price in Chilean pesos (CLP)"),
        Field("stock", INT),
        Field("description", TEXT),
        Field("created_at", TIME, default=LOAD_TIME),
        Field("updated_at", TIME, default=LOAD_TIME),
    ),
    serial=True,
)

CUSTOMERS = TableSpec(
    "shop_customers",
    "Registered customers",
    (
        Field("id", BIGINT, required=True),
        Field("name", TEXT, required=True, max_length=100),
        Field("email", TEXT, max_length=100),
        Field("phone", TEXT, max_length=20),
        Field("address", TEXT),
        Field("registered_at", TIME, default=LOAD_TIME),
        Field("active", BOOLEAN, default=True),
    ),
    serial=True,
    unique="email",
)

SALES = TableSpec(
    "shop_sales",
    "One row per product sold",
    (
        Field("id", BIGINT, required=True),
        Field("product_id", BIGINT, references="products"),
        Field("quantity", INT, required=True),
        Field("unit_price", MONEY),
        Field("total", MONEY, comment="Amount charged in Chilean pesos (CLP)"),
        Field("sold_at", TIME, default=LOAD_TIME),
        Field("customer_name", TEXT, max_length=100),
        Field("customer_email", TEXT, max_length=100),
    ),
    serial=True,
)

STREET_NODES = TableSpec(
    "street_nodes",
    "Crossings and places of the street map",
    (
        Field("id", BIGINT, required=True),
        Field("lat", DOUBLE, required=True),
        Field("lon", DOUBLE, required=True),
        Field("kind", TEXT, max_length=50, default="intersection"),
        Field("name", TEXT, max_length=200),
        Field("district", TEXT, max_length=100),
    ),
    unique="id",
)

STREET_EDGES = TableSpec(
    "street_edges",
    "Directed street segments",
    (
        Field("id", BIGINT, required=True),
        Field("src", BIGINT, references="street_nodes"),
        Field("dst", BIGINT, references="street_nodes"),
        Field("distance_m", DOUBLE, comment="Length in metres"),
        Field("max_speed", INT, default=50, comment="Speed limit in km/h"),
        Field("street", TEXT, max_length=200),
        Field("road_type", TEXT, max_length=50, default="street"),
        Field("minutes", DOUBLE, comment="Travel time"),
    ),
    serial=True,
)

INSERT_BATCHES = TableSpec(
    "insert_batches",
    "Multi-row inserts waiting to be loaded, each a JSON array of objects",
    (
        Field("batch_id", BIGINT, required=True),
        Field("received_at", TIME, required=True),
        Field("target", TEXT),
        Field("payload", TEXT),
    ),
)

SALE_INSERTS = TableSpec(
    "sale_inserts",
    "Single sales waiting to be loaded, with their values as the till typed them",
    (
        Field("insert_id", BIGINT, required=True),
        Field("received_at", TIME, required=True),
        Field("product_id", BIGINT, references="products"),
        Field("quantity", TEXT),
        Field("unit_price", TEXT),
        Field("total", TEXT),
        Field("sold_at", TEXT),
        Field("customer_name", TEXT),
        Field("customer_email", TEXT),
    ),
)

PRODUCT_UPDATES = TableSpec(
    "product_updates",
    "The log of single-row changes to the catalogue",
    (
        Field("update_id", BIGINT, required=True),
        Field("product_id", BIGINT, references="products"),
        Field("changed_at", TIME, required=True),
        Field("set_columns", ArrayType(TEXT)),
        Field("category", TEXT),
        Field("price", MONEY),
        Field("stock", INT),
    ),
)

# The columns of a product that an update may set.
UPDATABLE_COLUMNS = ("category", "price", "stock")

PRICE_REQUESTS = TableSpec(
    "price_requests",
    "Calls for a price estimate, each with a JSON body",
    (
        Field("request_id", BIGINT, required=True),
        Field("received_at", TIME, required=True),
        Field("body", TEXT),
    ),
)

PRODUCT_VECTORS = TableSpec(
    "product_vectors",
    "The vector collection",
    (
        Field("product_id", BIGINT, required=True, references="products"),
        Field("embedding", VECTOR),
    ),
)

PRODUCT_SEARCHES = TableSpec(
    "product_searches",
    "A batch of searches by text and by vector",
    (
        Field("search_id", BIGINT, required=True),
        Field("term", TEXT),
        Field("category", TEXT),
        Field("embedding", VECTOR),
    ),
)

# In dependency order: each table follows the tables its foreign keys reference.
STORED_TABLES = {
    spec.name: spec
    for spec in (CATEGORIES, PRODUCTS, CUSTOMERS, SALES, STREET_NODES, STREET_EDGES)
}
