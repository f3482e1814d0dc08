"""Document collections: parse exported bodies, read and append collections.

Documents have dynamic shape. Reading one takes a schema: each field is
matched by its exact name, a missing field or a value of another JSON type is
NULL, keys may be unquoted, and an integer may come wrapped as
``{"$numberLong": "digits"}`` (the extended JSON of document stores) or in
exponent notation. A body that is not a valid document gives NULL fields.

A ``DocumentStore`` appends to and reads from named collections. With a
document-store connector on the classpath it uses it (``format="mongodb"``);
otherwise it keeps each collection as JSON-lines files under a root folder,
which is also how collections are exported and archived.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# A JSON number whose value is whole, written without an exponent.
_WHOLE = r"\A-?[0-9]+(\.0*)?\z"


def _schema(schema: T.StructType | str) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def parse_documents(body: Column | str, schema: T.StructType | str) -> Column:
    """A struct column of ``schema`` parsed from JSON-like document text.

    Plain values come from one parse with the target types. Only rows with a
    number field that comes out NULL get a second look: a wrapped integer's
    digits count for any number field, and a number whose value is whole for
    integer fields. Text after the document makes it invalid.
    """
    body = F.col(body) if isinstance(body, str) else body
    schema = _schema(schema)
    # Read as a list, the text must hold exactly one document: anything after it spoils the list.
    listed = F.concat(F.lit("["), body, F.lit("]"))

    def parse(fields: list[T.StructField]) -> Column:
        found = F.from_json(listed, T.ArrayType(T.StructType(fields)), JSON_OPTIONS)
        return F.when(F.size(found) == 1, found[0])

    typed = parse(schema.fields)
    numeric = [f for f in schema.fields if isinstance(f.dataType, (*_INTEGRAL, T.FloatType, T.DoubleType))]
    if not numeric:
        return typed
    need_more = None
    for f in numeric:
        missing = typed[f.name].isNull()
        need_more = missing if need_more is None else need_more | missing
    need_more = typed.isNotNull() & need_more
    wrapper = T.StructType([T.StructField("$numberLong", T.StringType()), T.StructField("$numberInt", T.StringType())])
    wrapped = F.when(need_more & body.contains("$number"), parse([T.StructField(f.name, wrapper) for f in numeric]))
    # Whole numbers written with a fraction or exponent: the text keeps every
    # digit, the double parse tells a JSON number from a string.
    texts = F.when(need_more, parse([T.StructField(f.name, T.StringType()) for f in numeric]))
    doubles = F.when(need_more, parse([T.StructField(f.name, T.DoubleType()) for f in numeric]))

    fields = []
    for f in schema.fields:
        value = typed[f.name]
        if f in numeric:
            type_name = f.dataType.simpleString()
            digits = F.coalesce(wrapped[f.name]["$numberLong"], wrapped[f.name]["$numberInt"])
            value = F.coalesce(value, F.when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast(type_name)))
        if isinstance(f.dataType, _INTEGRAL):
            text = texts[f.name]
            exact = text.try_cast("decimal(38,18)")
            whole = F.when(text.rlike(_WHOLE), F.split_part(text, F.lit("."), F.lit(1)).try_cast(type_name)).when(
                text.rlike("[eE]") & (exact == F.floor(exact)), exact.try_cast(type_name)
            )
            value = F.coalesce(value, F.when(doubles[f.name].isNotNull(), whole))
        fields.append(value.alias(f.name))
    return F.when(typed.isNotNull(), F.struct(*fields))


def scan_collection(
    docs: DataFrame,
    collection: str,
    schema: T.StructType | str,
    id_column: str = "doc_id",
    collection_column: str = "coll",
    body_column: str = "body",
) -> DataFrame:
    """Typed rows of one collection of an exported document table.

    ``docs`` holds one document per row (id, collection name, body text).
    Returns the id and the schema's fields, one row per document of
    ``collection``; documents that do not parse keep their row with NULLs.
    """
    schema = _schema(schema)
    parsed = docs.where(F.col(collection_column) == collection).select(
        F.col(id_column), parse_documents(body_column, schema).alias("doc")
    )
    return parsed.select(id_column, *[F.col("doc")[f.name].alias(f.name) for f in schema.fields])


def to_documents(df: DataFrame, columns: list[str] | None = None, alias: str = "doc") -> Column:
    """Each row as one JSON object text; NULL fields are left out."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols])).alias(alias)


def profile_collections(
    docs: DataFrame, id_column: str = "doc_id", collection_column: str = "coll", body_column: str = "body"
) -> DataFrame:
    """Per collection: its size, its smallest document id and that document's body.

    Bodies are counted and returned as stored, whether or not they parse.
    The aggregation carries only the collection and the id, so no document
    body is sorted or shuffled by it; the bodies of the chosen ids are then
    picked up with a join (one row per collection on the small side).
    """
    firsts = docs.groupBy(F.col(collection_column).alias("coll")).agg(
        F.count(F.lit(1)).alias("documents"), F.min(id_column).alias("first_doc_id")
    )
    bodies = docs.select(
        F.col(collection_column).alias("body_coll"), F.col(id_column).alias("body_id"), F.col(body_column).alias("first_doc")
    )
    # The chosen id is always one of the collection's own documents, so an
    # inner join loses nothing and leaves Spark free to broadcast the small
    # per-collection side instead of shuffling every body.
    joined = firsts.join(
        bodies,
        (firsts["coll"].eqNullSafe(bodies["body_coll"])) & (firsts["first_doc_id"] == bodies["body_id"]),
        "inner",
    )
    return joined.select("coll", "documents", "first_doc_id", "first_doc")


@dataclass
class DocumentStore:
    """Named collections of documents.

    ``format`` is a Spark data source name. ``"mongodb"`` uses the document
    store connector with ``options`` (connection string, database, ...);
    ``"json"`` keeps each collection as JSON-lines files under ``root``.
    ``export``, a table of exported documents (``doc_id, coll, body``), makes
    a read-only store whose reads parse the stored bodies.
    ``default_collection`` is used when a call names no collection.
    """

    spark: SparkSession
    root: str | None = None
    format: str = "json"
    options: dict[str, str] = field(default_factory=dict)
    export: DataFrame | None = None
    default_collection: str = "documents"

    def _path(self, collection: str) -> str:
        if not self.root:
            raise ValueError("a file-backed document store needs a root folder")
        return f"{self.root.rstrip('/')}/{collection}"

    def append(
        self, df: DataFrame, collection: str | None = None, write_concern: str | None = None, **options: str
    ) -> None:
        """Append ``df`` as one document per row to ``collection`` (default: the store's).

        ``write_concern`` (for example ``"majority"``) is passed to the
        connector; without it the store's own default applies. For files the
        append is durable once Spark commits the write job. Existing
        documents stay and a rerun appends again.
        """
        collection = collection or self.default_collection
        opts = {**self.options, **options}
        if write_concern is not None and self.format != "json":
            opts["writeConcern.w"] = write_concern
        writer = df.write.mode("append")
        if self.format == "json":
            writer.options(**opts).json(self._path(collection))
        else:
            writer.format(self.format).options(**opts).option("collection", collection).save()

    def read(self, collection: str | None, schema: T.StructType | str, **options: str) -> DataFrame:
        """All documents of ``collection`` as rows of ``schema``.

        Read options such as a read preference go to the connector and do not
        change the result.
        """
        collection = collection or self.default_collection
        schema = _schema(schema)
        opts = {**self.options, **options}
        if self.export is not None:
            return scan_collection(self.export, collection, schema)
        if self.format == "json":
            return self.spark.read.schema(schema).options(**JSON_OPTIONS).json(self._path(collection))
        return (
            self.spark.read.format(self.format).schema(schema).options(**opts).option("collection", collection).load()
        )
