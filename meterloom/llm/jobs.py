"""Jobs that run each corpus operator with standard settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from meterloom.llm import packing, sentence_pieces
from meterloom.llm.batches import clean_text
from meterloom.llm.inputs import read_corpus_table, tokenizer_path
from meterloom.llm.jaccard import JaccardJoin
from meterloom.llm.quality import QualityModel
from meterloom.llm.secret_scan import SecretScanner
from meterloom.llm.sharding import ShardTree, with_slots
from meterloom.llm.shuffles import stored
from meterloom.llm.spelling import SpellingGrouper, extract_words
from meterloom.llm.substrings import SubstringDedup
from meterloom.llm.token_counts import count_tokens
from meterloom.llm.top_k import ImpactIndex, quantize_vector
from meterloom.llm.toxicity import ToxicityTrainer
from meterloom.llm.whitening import VectorGroups, Whitening, max_covariance_error

COUNTING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOKEN_LIMIT = 512

VECTOR_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100
N_NEIGHBOURS = 10

# Severity grades: mild, moderate and severe.
N_TOXIC_GRADES = 3

SHARD_TREE = ShardTree.regular(n_regions=2, racks_per_region=4, shards_per_rack=5)
RECORD_HEADER_BYTES = 16

# Scale (steps per unit) and zero point for quantizing embeddings to fixed point before whitening.
GRID_STEPS = 64
GRID_ZERO_POINT = 1_000_000
N_WHITENED_COMPONENTS = 16


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and return their locations and the masked text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = SecretScanner.for_corpus(documents).scan(documents, path="source")
    return scanned.select(
        "doc_id", "n_candidates", "n_secrets", "secrets", "masked_text"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return ImpactIndex.build(vectors).search(queries, N_NEIGHBOURS)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's standard and best-scoring SentencePiece ids, and a round-trip check."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode(
        documents, tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids", "best_ids", "best_score", "round_trips"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return their positions and checksums."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return packing.pack_pieces(
        tokenize_with_checksums(documents, tokenizer_dir).drop("ids")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity from 0 to 3 and flag those to reject."""
    scored = with_toxicity(read_corpus_table(spark, data_dir, "documents"), data_dir)
    return scored.selectExpr(
        "doc_id", "severity", "grade_probabilities", "toxic_probability", "is_toxic"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to those labelled good, and keep flag."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    scored = QualityModel.fit(documents, positive_labels).judge(documents)
    return scored.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "log_ratio"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a hash of the rest."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    deduped = SubstringDedup().remove_repeats(documents)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(
        documents, count_links=False
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 512 tokens."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def shard_slots(
    spark: SparkSession, data_dir: str, tree: ShardTree = SHARD_TREE
) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if the last rack gained one.

    The placement policy (``law``) is 'key': the shard depends only on the id and the tree, and
    adding a shard moves rows only to the new shard.
    """
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(clean_text()).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(clean_text()).alias("text_crc32"),
    )
    new_leaf = tree.leaves[-1]._replace(
        shard=max(leaf.shard for leaf in tree.leaves) + 1
    )
    return with_slots(tree.place(records)).select(
        *records.columns,
        *(lit("key").alias("law"), "shard", "slot"),
        tree.grown(new_leaf).leaf_of()["shard"].alias("grown_shard"),
        *("region", "rack"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, recurring word to a much more frequent word it may be a misspelling of."""
    documents = read_corpus_table(spark, data_dir, "documents")
    grouper = SpellingGrouper()
    return grouper.group(extract_words(documents, grouper.min_letters))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 16 whitened components of each quantized embedding, one row per component.

    The model is fitted on the ``n`` distinct quantized vectors. ``deviation`` is a vector's squared
    distance from their mean, times ``n`` squared. It is exact, or null on 64-bit overflow.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    points = embeddings.select(
        "vec_id", transform("embedding", _quantize).alias("point")
    )
    # Materialize the points: they are read three times and are much smaller than the embeddings.
    groups = VectorGroups.of(stored(points), "point")
    model = Whitening.fit(groups, N_WHITENED_COMPONENTS, count_copies=False)
    whitened = model.transform(groups).withColumn("deviation", _deviation(model))
    whitened = stored(whitened.drop("vector"))
    covariance_error = max_covariance_error(
        whitened, len(model.variances), count_copies=False
    )
    exploded = groups.join_back(whitened, "vec_id").select("*", posexplode("whitened"))
    return exploded.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(int(model.weight)).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained), "pos").alias("explained"),
        lit(covariance_error).alias("identity_error"),
    )


def with_toxicity(documents: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the binary labels in ``data_dir`` and score the documents."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return (
        ToxicityTrainer()
        .fit(documents, labels, "toxic", N_TOXIC_GRADES)
        .score(documents)
    )


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for packing, and add the CRC-32 of each piece's token ids."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_pieces(documents, tokenizer_file, EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _quantize(value: Column) -> Column:
    """Quantize a value to a whole number on the fixed-point grid, or null if it is not finite."""
    steps = floor(value * GRID_STEPS).cast("double")
    return when(F.abs(value) < float("inf"), steps + GRID_ZERO_POINT)


def _deviation(model: Whitening) -> Column:
    def squared_diff(value: Column, total: Column) -> Column:
        scaled = try_multiply(value.try_cast("bigint"), lit(int(model.weight)))
        diff = try_subtract(scaled, total.try_cast("bigint"))
        return try_multiply(diff, diff)

    squares = zip_with("vector", lit(model.sums), squared_diff)
    return aggregate(squares, lit(0).cast("bigint"), lambda acc, x: try_add(acc, x))
