"""Helpers for preserving a document's input columns through an operator, regardless of their names."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.lookups import digest


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a document key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return digest("doc_id", "text")


def wrap_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Add ``key`` and nest the input columns in a ``doc`` struct to avoid collisions with intermediate columns."""
    return docs.select(key.alias("key"), F.struct("*").alias("doc"))


def unwrap_documents(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``doc`` struct. ``extra_columns`` replace fields of the same name and are otherwise appended."""
    doc_columns = {
        name.lower() if name.lower() in extra_columns else name: F.col("doc")[name]
        for name in _get_doc_field_names(df)
    }
    columns = doc_columns | dict(extra_columns)
    # Rename with toDF, since an alias can shadow an intermediate column of the same name within one select.
    return df.select(*columns.values()).toDF(*columns)


def unwrap_with_text(
    df: DataFrame, new_text: Column, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten ``doc``, replacing the text and updating ``n_chars`` (if present) where ``new_text`` is not null."""
    df = df.withColumn("new_text", new_text)
    updated_columns = {"text": F.coalesce("new_text", "doc.text")}
    if "n_chars" in _get_doc_field_names(df):
        length = F.length("new_text").cast(
            df.schema["doc"].dataType["n_chars"].dataType
        )
        updated_columns["n_chars"] = F.coalesce(length, "doc.n_chars")
    return unwrap_documents(df, updated_columns | dict(extra_columns or {}))


def with_struct_fields(
    docs: DataFrame, result: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given fields of the ``result`` struct to the documents as top-level columns."""
    wrapped_df = docs.select(F.struct("*").alias("doc"), result.alias("result"))
    return unwrap_documents(
        wrapped_df, {name: F.col("result")[name] for name in fields}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _get_doc_field_names(df: DataFrame) -> list[str]:
    return df.schema["doc"].dataType.names
