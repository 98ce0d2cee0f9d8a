"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last only filter rows and preserve the input schema.
Null text is treated as empty, duplicate ids count once, and rows with a null id are dropped; see :mod:`subtally.llm`.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from subtally.llm import queries
from subtally.llm.decontamination import drop_contaminated
from subtally.llm.exact_dedup import drop_exact_duplicates
from subtally.llm.near_dedup import drop_near_duplicates
from subtally.llm.packing import pack
from subtally.llm.quality import drop_low_quality
from subtally.sources.scratch import store_or_scratch
from subtally.sources.stores import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7. If none of ``docs`` is labelled good, keep them all."""
    return drop_low_quality(docs, queries.read_trusted_doc_ids(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, including empty text, keeping the smallest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 4,096 tokens. The last column contains each chunk's token ids."""
    packed = pack(queries.build_document_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, target: TableStore | None = None
) -> DataFrame:
    """Apply :data:`STAGES` to ``documents``. Each result is written to ``target`` under its stage's name and reread."""
    target = store_or_scratch(spark, target)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = target.write(name, stage(spark, docs, sf_dir))
    return docs
