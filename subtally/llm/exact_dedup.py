"""Find exact duplicate documents by comparing chunk recipes, using only DataFrame functions.

Each text is split with content-defined chunking. Every distinct chunk gets an identifier, and a document's *recipe*
is the ordered list of its chunk identifiers. Only recipes, which are about 2% of the text size, are grouped and
joined. Text is shuffled once, as bounded-size chunks deduplicated within each task, to verify that no identifier maps
to two different chunks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    length,
    lit,
    md5,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from subtally.functions.columns import with_pushdown_barrier
from subtally.llm.corpus import select_texts, exclude_documents
from subtally.llm.execution import settle
from subtally.operators.joins import lookup

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_UNNORMALIZED_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_SENTENCES_PER_CHUNK = 12
_WORDS_PER_CHUNK = 160
MAX_CHUNK_BYTES = 1 << 16

Fingerprint = Callable[[Column], Column]


def _md5(chunk: Column) -> Column:
    return unhex(md5(chunk))


def find_exact_duplicates(
    docs: DataFrame, fingerprint: Fingerprint = _md5
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks`` for each document.

    Texts are compared after collapsing each run of ASCII whitespace to one space, without trimming. The smallest
    ``doc_id`` in each duplicate group is kept. Null and empty texts form one group; see :mod:`subtally.llm` for other
    edge cases. The result is exact for any chunk ``fingerprint`` function, even one with collisions.
    """
    recipes = settle(build_chunk_recipes(docs, fingerprint))
    groups = recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return lookup(recipes, groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "text_sha256",
        size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents with :func:`find_exact_duplicates`, preserving all columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~col("kept")))


def build_chunk_recipes(docs: DataFrame, fingerprint: Fingerprint = _md5) -> DataFrame:
    """Return ``doc_id``, ``recipe`` and ``text_sha256`` for each document, after normalizing whitespace.

    A chunk is identified by its ``fingerprint`` and ``variant``, its index among the distinct chunks with that
    fingerprint. The collision table is nearly empty, so Spark broadcasts it automatically.
    """
    normalized = select_texts(docs).select(
        "doc_id",
        with_pushdown_barrier(
            regexp_replace("text", _UNNORMALIZED_WHITESPACE, " ")
        ).alias("text"),
    )
    chunks = (
        normalized.select(
            "doc_id",
            sha2("text", 256).alias("text_sha256"),
            content_defined_chunks(col("text")).alias("chunks"),
        )
        .select(
            "doc_id", "text_sha256", posexplode_outer("chunks").alias("place", "chunk")
        )
        .withColumn("fingerprint", fingerprint(col("chunk")))
    )
    collisions = settle(
        chunks.groupBy("fingerprint")
        .agg(collect_set("chunk").alias("rivals"))
        .filter(size("rivals") > 1)
        .select(posexplode(sort_array("rivals")).alias("variant", "chunk"))
    )
    chunk_id = struct("fingerprint", coalesce("variant", lit(0)).alias("variant"))
    ordered_chunks = sort_array(
        collect_list(struct("place", chunk_id.alias("identifier")))
    )
    chunks_with_variants = lookup(chunks, collisions, "chunk")
    return chunks_with_variants.groupBy("doc_id", "text_sha256").agg(
        ordered_chunks["identifier"].alias("recipe")
    )


def content_defined_chunks(text: Column) -> Column:
    """Split ``text`` losslessly into one or more binary chunks of at most :data:`MAX_CHUNK_BYTES`.

    Boundaries are chosen by sentence hash, so an edit only changes nearby chunks. Oversized chunks are split again by
    word hash, and any that are still too large are split at the size limit.
    """

    def split_oversized(chunk: Column) -> Column:
        subchunks = flatten(
            transform(_split_by_content(chunk, " ", _WORDS_PER_CHUNK), _split_by_size)
        )
        return when(
            octet_length(chunk) <= MAX_CHUNK_BYTES, array(chunk.cast("binary"))
        ).otherwise(subchunks)

    return flatten(
        transform(_split_by_content(text, ".", _SENTENCES_PER_CHUNK), split_oversized)
    )


def _split_by_content(text: Column, separator: str, units_per_chunk: int) -> Column:
    """Split ``text`` after about one ``separator`` in ``units_per_chunk``, chosen by the preceding unit's hash."""

    def build_chunks(units: Column) -> Column:
        n_units = size(units)

        def is_boundary(position: Column) -> Column:
            return position.isin(0, n_units) | (
                F.hash(get(units, position - 1)) % units_per_chunk == 0
            )

        def join_units(start: Column, end: Column) -> Column:
            suffix = when(end < n_units, separator).otherwise("")
            return concat(
                array_join(F.slice(units, start + 1, end - start), separator), suffix
            )

        def split_at(boundaries: Column) -> Column:
            return transform(
                F.slice(boundaries, 2, n_units),
                lambda end, i: join_units(get(boundaries, i), end),
            )

        return _let(F.filter(sequence(lit(0), n_units), is_boundary), split_at)

    return _let(split(text, "\\" + separator), build_chunks)


def _split_by_size(text: Column) -> Column:
    def build_chunks(content: Column) -> Column:
        starts = sequence(
            lit(1), greatest(length(content), lit(1)), lit(MAX_CHUNK_BYTES)
        )
        return transform(
            starts, lambda start: substring(content, start, MAX_CHUNK_BYTES)
        )

    return _let(text.cast("binary"), build_chunks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), body)[0]
