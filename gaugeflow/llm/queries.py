"""Run the operators with production parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text). Vocabularies are read from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.chat import format_conversations
from gaugeflow.llm.decontamination import measure_contamination
from gaugeflow.llm.language_id import identify_language, train_language_model
from gaugeflow.llm.lexicon import Lexicon
from gaugeflow.llm.line_chunks import deduplicate_lines
from gaugeflow.llm.near_duplicates import cluster_near_duplicates
from gaugeflow.llm.packing import pack_pieces
from gaugeflow.llm.secret_scan import KNOWN_SECRET_PATTERNS, scan_secrets
from gaugeflow.llm.token_counts import UnigramModel, count_tokens
from gaugeflow.llm.tokenizing import tokenize_into_pieces
from gaugeflow.llm.top_k import quantize, top_k_by_inner_product
from gaugeflow.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of the documents that is held out from training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return fold.eqNullSafe(1).alias("held_out")


def learn_training_lexicon(documents: DataFrame, data_dir: str) -> Lexicon:
    """Learn the toxicity lexicon from the labels of the training split."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return learn_lexicon(documents, labels.filter(~held_out()))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each piece a position in a 2,048-token sequence, with a checksum of its token ids."""
    tokenizer_path = _get_vocabulary_path(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, word_by_word=True, with_ids=False
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction (threshold 0.7) and lexicon matches."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_toxicity(documents, learn_training_lexicon(documents, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted, "terms")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85 percent similarity on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return measure_contamination(*tables).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that occur earlier in the corpus."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in each document's most likely segmentation with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(_get_vocabulary_path(COUNTING_VOCABULARY))
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~held_out()))
    return identify_language(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product matches of every 100th embedding, quantized to 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with alternating roles and a final assistant turn."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with known-pattern counts and digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def _get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
