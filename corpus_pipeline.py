"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns. Rows with null text have no language and are
dropped in the first stage. Empty input produces empty output, and rows with the same id are kept
or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession

from coursepulse.llm.decontamination import drop_contaminated
from coursepulse.llm.encoding import tokenizer_path
from coursepulse.llm.languages import keep_identified, train_language_models
from coursepulse.llm.near_duplicates import drop_near_duplicates
from coursepulse.llm.packing import pack_documents
from coursepulse.llm.repeats import remove_repeats
from coursepulse.llm.tasks import read_table
from coursepulse.sources.folders import Folder, create_scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    If the corpus has no labels to train on, all documents are kept.
    """
    models = train_language_models(docs)
    return keep_identified(docs, models) if models.languages else docs


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a lower id."""
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json")).drop("loss_mask")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage is checkpointed as Parquet in `work_dir`, which defaults to a new directory on shared
    storage. Rerunning with the same directory resumes after the last completed stage.
    """
    work_folder = (
        Folder(spark, work_dir) if work_dir else create_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not work_folder.exists(name):
            tmp_name = f"_draft-{name}-{len(work_folder.find('_draft-*'))}"
            stage(spark, docs, sf_dir).write.parquet(
                (work_folder / tmp_name).path, compression="zstd"
            )
            work_folder.move(tmp_name, work_folder / name)
        docs = spark.read.parquet((work_folder / name).literal)
    return docs
