"""Each operator applied to the ``documents`` table of a folder, as a report that can be audited.

Bulky results, such as texts and token ids, are reported by their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm.bpe import BytePairTokenizer
from readerpulse.llm.documents import held_out, read_table
from readerpulse.llm.exact_dedup import DigestIndex
from readerpulse.llm.fingerprints import compute_fingerprints
from readerpulse.llm.jaccard_join import similarity_classes
from readerpulse.llm.language import fit_languages
from readerpulse.llm.licenses import scan_licenses
from readerpulse.llm.packing import pack_documents
from readerpulse.llm.pieces import resolve_tokenizer_path
from readerpulse.llm.pii import fit_span_classifier
from readerpulse.llm.pii_labelers import PII_KINDS
from readerpulse.llm.quality import score_quality
from readerpulse.llm.toxicity import MAX_EXAMPLES, fit_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
# The commonest software licences, whose mentions the licence report counts.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in each document, with counts and a digest of the certain kinds."""
    docs = read_table(spark, data_dir)
    certain = [kind.name for kind in PII_KINDS if kind.certain]

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    found = fit_span_classifier(docs).find(docs)
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in certain),
        F.sha2(written(of_kinds(*certain)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group the documents that chains of highly similar shingle sets connect."""
    classes = similarity_classes(read_table(spark, data_dir), width, threshold)
    return classes.select("key.doc_id", "n_shingles", "component_id", "n_links")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document's paragraphs, regardless of their order."""
    return compute_fingerprints(read_table(spark, data_dir)).select(
        "doc_id", as_hex("fingerprint")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Admit the documents to a digest index, and tell which row stays for each text."""
    verdicts = DigestIndex(spark, index).admit(read_table(spark, data_dir))
    digest = as_hex("digest").alias("text_sha256")
    return verdicts.select("key.doc_id", "keep_id", "group_size", "kept", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, learning from two thirds of the labels."""
    unseen = held_out(folds=3, fold=1)
    labels = read_labels(spark, data_dir, "quality").where(~unseen)
    return _select_predictions(
        score_quality(read_table(spark, data_dir), labels), unseen
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and both digests."""
    tokenizer = BytePairTokenizer(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return tokenizer.encode(read_table(spark, data_dir), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, learning from two thirds of the documents."""
    docs = read_table(spark, data_dir)
    unseen = held_out(folds=3, fold=1)
    predictions = fit_languages(docs.where(~unseen)).predict(docs)
    return predictions.select("doc_id", unseen, "lang_pred", "score")


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's toxicity, learning from four fifths of the labels."""
    docs = read_table(spark, data_dir)
    unseen = held_out(folds=5, fold=0)
    labels = read_labels(spark, data_dir, "toxic").where(~unseen)
    return _select_predictions(
        fit_toxicity(docs, labels, max_examples=max_examples).score(docs), unseen
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document names, and where it names the commonest three."""
    label_of = F.create_map(
        *(F.lit(part) for entry in BASE_PHRASES.items() for part in entry)
    )
    base = F.filter("matches", lambda match: match["phrase"].isin(*BASE_PHRASES))
    base_labels = F.array_distinct(
        F.transform(base, lambda match: label_of[match["phrase"]])
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("labels", base_labels)), ",").alias(
            "labels"
        ),
        "score",
        "terms",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = 4096,
) -> DataFrame:
    """Pack the documents into training sequences, and list where each piece of each one lies."""
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_table(spark, data_dir), tokenizer, EOS_TOKEN_ID, capacity
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def as_hex(column: str) -> Column:
    return F.lower(F.hex(column)).alias(column)


def _select_predictions(scores: DataFrame, unseen: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", unseen, "score", predicted)


JOBS = {
    job.__name__: job
    for job in (
        personal_data_spans,
        near_duplicate_components,
        document_fingerprints,
        exact_duplicates,
        quality_scores,
        token_round_trips,
        language_predictions,
        toxicity_scores,
        license_findings,
        packed_pieces,
    )
}
