"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Each output is checkpointed to the shared folder before the next stage reads it, so losing an
executor recomputes at most the current stage. With a working directory, a failed run can also
resume from the last completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm.documents import read_table
from readerpulse.llm.exact_dedup import drop_exact_duplicates
from readerpulse.llm.jaccard_join import drop_near_duplicates
from readerpulse.llm.jobs import EOS_TOKEN_ID, PACKING_TOKENIZER, read_labels
from readerpulse.llm.packing import pack_documents
from readerpulse.llm.pieces import resolve_tokenizer_path
from readerpulse.llm.pii import fit_span_classifier
from readerpulse.llm.toxicity import fit_toxicity
from readerpulse.sources.folders import Folder
from readerpulse.sources.stored import StoredTable
from readerpulse.sources.workspace import get_shared_folder

_FINISHED = "_FINISHED"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the ``toxic`` labels. No-op without labels."""
    return fit_toxicity(docs, read_labels(spark, sf_dir, "toxic")).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = fit_span_classifier(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into full sequences and return the segments with token ids and a checksum."""
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    With ``work_dir``, each stage is checkpointed under its name and a rerun resumes at the first
    incomplete stage, so use a separate directory per corpus. Without it, the intermediate tables,
    each nearly a full copy of the corpus, are deleted once the final output is written.
    """
    if work_dir:
        return _run_stages(STAGES, spark, sf_dir, Folder(spark, work_dir))
    *cleaning_stages, (_, packing_stage) = STAGES
    with Folder(spark, get_shared_folder(spark)).staging_area("corpus-") as staging_dir:
        cleaned_df = _run_stages(cleaning_stages, spark, sf_dir, staging_dir)
        return StoredTable(spark, None).replace(
            packing_stage(spark, cleaned_df, sf_dir)
        )


def _run_stages(
    stages: list, spark: SparkSession, sf_dir: str, work: Folder
) -> DataFrame:
    docs, resuming = read_table(spark, sf_dir), True
    for name, stage in stages:
        stage_dir = work / name
        resuming = resuming and (stage_dir / _FINISHED).exists()
        if not resuming:
            StoredTable(spark, stage_dir.path).replace(stage(spark, docs, sf_dir))
            stage_dir.mark(_FINISHED)
        docs = spark.read.parquet(stage_dir.path)
    return docs
