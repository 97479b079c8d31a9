"""Jobs that run the corpus operators with production settings over a directory of tables.

The directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet. See the
underlying operator for how each job handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.chunks import load_tokenizer
from gridpanel.llm.decontamination import find_leaks
from gridpanel.llm.html_text import extract_text
from gridpanel.llm.licenses import scan_licenses
from gridpanel.llm.packing import tokenize_into_pieces, pack_pieces
from gridpanel.llm.sharding import assign_shards, compute_shard_id
from gridpanel.llm.simhash import find_near_duplicates
from gridpanel.llm.token_counts import count_tokens
from gridpanel.llm.top_k import top_k
from gridpanel.llm.toxicity import ToxicityModel, score_toxicity
from gridpanel.llm.warc import read_archive, sha1_base32, target_uri, write_archive
from gridpanel.sources.inputs import input_path
from gridpanel.storage.workspace import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUANTIZATION = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with its token ids replaced by their CRC-32."""
    pieces = tokenize_into_pieces(
        docs, load_tokenizer(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into the fewest 4,096-token sequences the search finds, returning one row per piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark ``item_ids`` and maximum ``overlap``."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_join(leaks.item_id, ',') AS item_ids",
        "coalesce(array_max(leaks.overlap), 0D) AS overlap",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, mention and notice labels, and maximum containment score."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(mentions.label, notices.label)), ',') AS labels",
        "coalesce(array_max(notices.containment), 0D) AS score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards keyed by id, and its shard after resharding to 41."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(digests, "doc_id", NUM_SHARDS)
    return sharded_df.withColumn(
        "grown_shard", compute_shard_id(sharded_df, "doc_id", NUM_SHARDS + 1)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product after quantization.

    Embeddings that are null or have a null or non-finite component are excluded.
    """

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"),
            F.floor(QUANTIZATION * component.cast("double")),
        )

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to the shared directory, read each URL back through the index, and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(pages, archive_dir)
    records = read_archive(
        pages.select(target_uri(F.col("url"), F.col("page_id")).alias("url")),
        archive_dir,
    )
    return records.select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 512 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_tokenizer(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from training, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and number of significant passages."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
