"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is written to Parquet and read back by the next, so no stage depends on the
executors that ran an earlier one. All stages but the last return documents with the input schema.

Null and empty texts pass all filters and are packed as a single EOS token. Rows with a null id pass
near-deduplication, and one copy of each duplicate row is kept. Ties go to the smaller id, texts are
never truncated, extra columns of any name are passed through, and empty tables yield no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.decontamination import drop_contaminated
from gaugeflow.llm.line_chunks import ChunkRemovalRule, drop_duplicate_chunks
from gaugeflow.llm.near_duplicates import SIMILARITY_PERCENT, drop_near_duplicates
from gaugeflow.llm.queries import build_packing_plan, read_table, learn_training_lexicon
from gaugeflow.llm.toxicity import drop_toxic
from gaugeflow.sources.scratch import new_work_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``sf_dir``."""
    return drop_toxic(docs, learn_training_lexicon(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents that become empty as a result.

    Only confirmed near-duplicates are left intact, since the next stage drops them entirely.
    """
    return drop_duplicate_chunks(
        docs, ChunkRemovalRule(near_copy_percent=SIMILARITY_PERCENT)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark in ``sf_dir`` reaches 5% of their words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document segment to a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing to the shared scratch directory."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{work_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
