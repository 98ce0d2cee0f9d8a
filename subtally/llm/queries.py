"""Queries that run each operator with production settings on the tables in a folder.

The tables are ``documents`` (``doc_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``), ``benchmark``
(``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``, ``toxic``). Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from subtally.llm import packing, quality, sharding, token_files, toxicity
from subtally.llm.decontamination import score_contamination
from subtally.llm.exact_dedup import find_exact_duplicates
from subtally.llm.html_extraction import extract_main_text
from subtally.llm.near_dedup import find_near_duplicates
from subtally.llm.substring_dedup import (
    remove_duplicate_substrings,
    find_duplicate_passages,
)
from subtally.llm.tokenization import Vocabulary
from subtally.sources.scratch import store_or_scratch, scratch_folder
from subtally.sources.stores import FolderStore, TableStore

N_SHARDS = 64
TOXICITY_THRESHOLD = 0.3

# DuckDB SQL equivalent of :func:`exact_dedup`, over a ``documents`` view.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH tidy AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM tidy WINDOW copies AS (PARTITION BY text)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return FolderStore(spark, folder).read(name)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are used for evaluation, never training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def read_trusted_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of training documents labelled high quality. Negative labels are not used."""
    return read_training_labels(spark, folder).filter("quality = 1").select("doc_id")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every duplicated 400-byte substring and summarise what remains of each document.

    ``n_repeated_words`` counts input words in duplicated passages of over 50 words, whether or not they were removed.
    """
    docs = read_table(spark, folder, "documents")
    n_words = F.sum(col("end") - col("start")).alias("n_repeated_words")
    passages = find_duplicate_passages(docs).groupBy("doc_id").agg(n_words)
    digests = remove_duplicate_substrings(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return digests.join(passages, "doc_id", "left").fillna(0, "n_repeated_words")


def document_shards(
    spark: SparkSession, folder: str, target: TableStore | None = None
) -> DataFrame:
    """Write the documents to 64 shards and read back each document's shard assignment."""
    docs = read_table(spark, folder, "documents")
    shards = sharding.make_shard_names(N_SHARDS)
    written = sharding.write_shards(
        docs, store_or_scratch(spark, target), "shards", shards
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return written.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains benchmark items."""
    return score_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def toxic_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tagger on the training labels and return each document's toxicity score and toxic spans."""
    docs = read_table(spark, folder, "documents")
    tagger = toxicity.train_tagger(
        toxicity.label_toxic_spans(docs, read_training_labels(spark, folder))
    )
    return _with_predictions(
        toxicity.score_toxicity(docs, tagger, TOXICITY_THRESHOLD), TOXICITY_THRESHOLD
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation and flag the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop(
        "n_chunks"
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the placement of each piece."""
    return packing.pack(
        build_document_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def build_document_pieces(docs: DataFrame) -> DataFrame:
    """Build the input pieces for :func:`best_fit_packing`, each with its ``ids`` and their checksum."""
    pieces = packing.split_into_pieces(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=1)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the trusted documents and the unlabelled corpus."""
    scores = quality.score_quality(
        read_table(spark, folder, "documents"), read_trusted_doc_ids(spark, folder)
    )
    return _with_predictions(scores, quality.DEFAULT_THRESHOLD)


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id",
        "url",
        "text",
        n_chars,
        "n_blocks",
        "n_repeated_blocks",
        "n_kept_blocks",
    )


def binary_token_output(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all documents as token files to ``target``, then read them back and report a checksum per document."""
    target = target or scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), target, vocabulary
    )
    return (
        token_files.read_token_files(spark, target)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:]
    )
