"""Column names, schemas and validation rules for the product catalogue."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CODE = "code"
MODIFIED = "last_modified_t"
NAME = "product_name"
BRANDS = "brands"
CATEGORIES = "categories_en"
LABELS = "labels_en"
COUNTRIES = "countries_en"
GRADE = "nutriscore_grade"
TAGS = "ingredients_tags"
FOOD_GROUP = "food_groups_en"
ENERGY = "energy_kcal_100g"
FAT = "fat_100g"
SATURATED_FAT = "saturated_fat_100g"
CARBOHYDRATES = "carbohydrates_100g"
SUGARS = "sugars_100g"
PROTEINS = "proteins_100g"
SALT = "salt_100g"
INGESTED = "ingest_at_t"
EDITOR = "last_modified_by"
PACK_SIZE = "quantity"
SERVING_SIZE = "serving_size"

NUTRIENTS = (ENERGY, FAT, SATURATED_FAT, CARBOHYDRATES, SUGARS, PROTEINS, SALT)

# Columns selected from the wide dump, in the order used by the cache and the bronze table.
PRODUCT_COLUMNS = (
    CODE,
    MODIFIED,
    NAME,
    BRANDS,
    CATEGORIES,
    LABELS,
    COUNTRIES,
    GRADE,
    TAGS,
    FOOD_GROUP,
    *NUTRIENTS,
)

# A valid product row has values in both identity columns and at least one detail column.
IDENTITY_COLUMNS = (CODE, NAME)
DETAIL_COLUMNS = tuple(name for name in PRODUCT_COLUMNS if name not in IDENTITY_COLUMNS)

CATEGORICAL_COLUMNS = (CATEGORIES, LABELS, COUNTRIES, GRADE, TAGS, FOOD_GROUP)

# Maps table column names to dump header names where the two differ.
HEADER_ALIASES = {ENERGY: "energy-kcal_100g", SATURATED_FAT: "saturated-fat_100g"}

# Substring in the name of every dump column that holds an amount per 100 g.
NUTRIENT_COLUMN_MARKER = "100g"

# Inclusive bounds on plausible amounts per 100 g: kcal for energy, grams for the rest.
NUTRIENT_BOUNDS = {name: (0, 900 if name == ENERGY else 100) for name in NUTRIENTS}

# Energy per gram of each macronutrient (the Atwater factors).
KCAL_PER_GRAM = {FAT: 9, CARBOHYDRATES: 4, PROTEINS: 4}

# Placeholders that contributors enter for missing values.
NULL_PLACEHOLDERS = ("unknown", "n/a", "na", "")

# Nutrition grades, best first.
GRADES = ("a", "b", "c", "d", "e")

BRONZE_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in PRODUCT_COLUMNS),
        StructField(INGESTED, TimestampType()),
    ]
)

SILVER_SCHEMA = StructType(
    [
        StructField(CODE, StringType(), nullable=False),
        StructField(MODIFIED, LongType(), nullable=False),
        StructField(NAME, StringType(), nullable=False),
        *(
            StructField(name, StringType())
            for name in (BRANDS, LABELS, COUNTRIES, FOOD_GROUP, CATEGORIES, GRADE)
        ),
        StructField(TAGS, ArrayType(StringType())),
        *(StructField(name, DoubleType()) for name in NUTRIENTS),
    ]
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.fieldNames())

# The product attributes of a revision: all silver columns except the code and modification time.
STATE_COLUMNS = tuple(name for name in SILVER_COLUMNS if name not in (CODE, MODIFIED))
