"""Parse the publishers' JSON documents with explicit schemas and flatten them into rows.

Parsing assigns each document a ``state``: 'ok', 'no_records' if it is a JSON object without a
records array, or 'corrupt' if it is not a single complete JSON object. Malformed documents never
fail the job.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import PLACE_KEYS, RENT
from hearthstat.functions.json_text import (
    extract_element_skeletons,
    is_enclosed_in_braces,
    parse_object,
    quote_numbers,
    bind_parsed,
)

OK = "ok"
NO_RECORDS = "no_records"
CORRUPT = "corrupt"

# JSON keys used in the publishers' indicator and price index documents.
INDICATOR_RECORDS_KEY = "valors"
CODE_LISTS_KEY = "Àmbits"
INDEX_ENTRIES_KEY = "Data"
INDEX_ENTRY_KEYS = {"year": "Anyo", "month": "FK_Periodo", "value": "Valor"}

RECORD_COLUMNS = (*PLACE_KEYS, "year", "quarter", "figure")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file in a directory as one row, with its ``file_name`` and contents as ``body``."""
    files = spark.read.text(input_dir, wholetext=True)
    return files.select("_metadata.file_name", F.col("value").alias("body"))


def parse_indicator_documents(documents: DataFrame) -> DataFrame:
    """Parse ``body`` and add ``state``, the record ``elements`` and ``code_lists`` as columns."""
    document = _parse_document(
        quote_numbers(F.col("body")),
        INDICATOR_RECORDS_KEY,
        [*RECORD_COLUMNS[:-1], "amount", "quantity"],
        f"`{CODE_LISTS_KEY}` string",
    )
    # Parse each geographic level separately so that a malformed one does not null out the others.
    levels = F.from_json(F.col("document")[CODE_LISTS_KEY], "map<string, string>")
    code_lists = F.transform_values(
        levels, lambda _, raw: F.from_json(raw, "map<string, string>")
    )
    parsed = _with_elements(documents, document, INDICATOR_RECORDS_KEY)
    return parsed.withColumn("code_lists", code_lists).drop("document")


def parse_index_documents(documents: DataFrame) -> DataFrame:
    """Parse ``body`` and add ``state`` and the monthly ``elements`` as columns."""
    document = _parse_document(
        F.col("body"), INDEX_ENTRIES_KEY, INDEX_ENTRY_KEYS.values()
    )
    return _with_elements(documents, document, INDEX_ENTRIES_KEY).drop("document")


def is_valid_document() -> Column:
    """Return a predicate matching parsed documents that contain a records array."""
    return F.col("state") == OK


def indicator_records(documents: DataFrame, *keep: str) -> DataFrame:
    """Return one row of raw strings per well-formed record, with its 1-based ``position``.

    ``documents`` must have a ``dataset`` column. Columns listed in ``keep`` are passed through.
    """
    items = F.transform("elements", _record_items)
    exploded = documents.select(*keep, F.posexplode(items).alias("offset", "items"))
    return exploded.where(F.array_size("items") == len(RECORD_COLUMNS)).select(
        *keep,
        (F.col("offset") + 1).alias("position"),
        *(
            F.get("items", index).alias(name)
            for index, name in enumerate(RECORD_COLUMNS)
        ),
    )


def misshapen_elements(documents: DataFrame) -> DataFrame:
    """Return malformed elements dropped by ``indicator_records``, as JSON with quoted numbers."""
    exploded = documents.select(
        "download_id", "dataset", F.posexplode("elements").alias("offset", "element")
    )
    length = F.array_size(F.try_variant_get("element", "$", "array<variant>"))
    is_object = F.try_variant_get("element", "$", "map<string, variant>").isNotNull()
    return exploded.where(~(length.eqNullSafe(len(RECORD_COLUMNS)) | is_object)).select(
        "download_id",
        "dataset",
        (F.col("offset") + 1).alias("position"),
        F.to_json("element").alias("element"),
    )


def code_entries(documents: DataFrame, *keep: str) -> DataFrame:
    """Explode the documents' code lists into one (area, code, name) row per entry."""
    levels = documents.select(
        *keep, F.explode_outer("code_lists").alias("area", "names")
    )
    return levels.select(*keep, "area", F.explode("names").alias("code", "name"))


def code_count() -> Column:
    """Count the entries across all code lists of a parsed document."""
    sizes = F.transform(
        F.map_values("code_lists"), lambda names: F.array_size(F.map_keys(names))
    )
    total = F.aggregate(
        sizes, F.lit(0).cast("long"), lambda acc, size: acc + F.zeroifnull(size)
    )
    return F.zeroifnull(total)


def index_entries(documents: DataFrame, *keep: str) -> DataFrame:
    """Return one (year, month, value) row per JSON object. Invalid numeric fields become null."""
    year, month, value = INDEX_ENTRY_KEYS.values()
    schema = f"struct<{year} variant, {month} variant, {value} variant>"
    objects = F.transform(
        "elements", lambda element: F.try_variant_get(element, "$", schema)
    )
    entry = F.col("entry")
    return (
        documents.select(*keep, F.explode(objects).alias("entry"))
        .where(entry.isNotNull())
        .select(
            *keep,
            _parse_json_integer(entry[year]).alias("year"),
            _parse_json_integer(entry[month]).alias("month"),
            _parse_json_number(entry[value]).alias("value"),
        )
    )


def _parse_document(
    text: Column, records_key: str, record_keys: Iterable[str], *fields: str
) -> Column:
    """Parse a document, reading its records as variants because their structure can vary."""
    record_schema = ", ".join(f"{key} variant" for key in record_keys)

    def to_variant(record: Column, skeleton: Column) -> Column:
        return (
            F.when(
                skeleton.startswith("{"),
                F.to_variant_object(F.from_json(record, record_schema)),
            )
            .when(skeleton.startswith("["), F.try_parse_json(record))
            .otherwise(record.cast("variant"))
        )

    def with_variant_records(document: Column) -> Column:
        records = F.zip_with(
            document[records_key],
            extract_element_skeletons(text, records_key),
            to_variant,
        )
        return document.withField(records_key, records)

    # Variants do not allow duplicate keys. In the rare case that a record has them, fall back to
    # reparsing the document record by record, keeping the last value for each key.
    return F.coalesce(
        parse_object(text, f"{records_key} array<variant>", *fields),
        bind_parsed(
            parse_object(text, f"{records_key} array<string>", *fields),
            with_variant_records,
        ),
    )


def _with_elements(
    documents: DataFrame, document: Column, records_key: str
) -> DataFrame:
    has_braces = is_enclosed_in_braces(F.col("body"))
    # The generator blocks predicate pushdown, so downstream filters do not reparse the body.
    parsed = documents.withColumn(
        "document", F.explode_outer(F.array(F.when(has_braces, document)))
    )
    elements = F.col("document")[records_key]
    state = (
        F.when(elements.isNotNull(), OK)
        .when(has_braces & parse_object(F.col("body")).isNotNull(), NO_RECORDS)
        .otherwise(CORRUPT)
    )
    return parsed.withColumns({"state": state, "elements": elements})


def _record_items(element: Column) -> Column:
    """Extract a record's values as strings from an array or an object keyed by column name."""
    figure_key = F.when(F.col("dataset") == RENT, "amount").otherwise("quantity")
    keys = [*RECORD_COLUMNS[:-1], figure_key]

    def to_ordered_array(fields: Column) -> Column:
        return F.when(fields.isNotNull(), F.array(*(fields[key] for key in keys)))

    return F.coalesce(
        F.try_variant_get(element, "$", "array<string>"),
        bind_parsed(
            F.try_variant_get(element, "$", "map<string, string>"), to_ordered_array
        ),
    )


def _parse_json_number(field: Column) -> Column:
    """Cast a JSON number to double. Unlike a plain cast, this returns null for "3.5" and true."""
    return F.when(
        ~F.schema_of_variant(field).isin("STRING", "BOOLEAN"), field.try_cast("double")
    )


def _parse_json_integer(field: Column) -> Column:
    return F.when(_parse_json_number(field) % 1 == 0, field.try_cast("long"))
