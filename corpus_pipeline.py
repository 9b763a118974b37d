"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the corpus folder. All stages but the
last preserve their input columns, including any extra ones. Empty input produces empty output.
Run with `python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm.exact_dedup import drop_exact_duplicates
from cinelake.llm.jaccard_join import JaccardJoin
from cinelake.llm.language_id import LanguageIdentifier
from cinelake.llm.queries import read_table, build_training_mix
from cinelake.llm.sentence_pieces import encode, load_model
from cinelake.llm.steps import with_step_session, exclude_documents
from cinelake.session import start_session
from cinelake.sources.scratch import ScratchFolder, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language covering at least 40%.

    The model is trained on the documents' own labels, but every row, labelled or not, is classified
    by its text, so rows in a script absent from the labelled data are dropped. If no rows are
    labelled, all texts containing a letter are kept.
    """
    return with_step_session(
        LanguageIdentifier.fit(docs).keep_recognised(docs, min_score=0.4)
    )


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows with no words or a null id are always kept. Rows sharing an id are kept or dropped together.
    """
    components = JaccardJoin(docs, gram_words=5, threshold=0.8).components()
    return exclude_documents(docs, components.filter("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents for the training mix, returning each row zero, one or two times.

    Null sources are treated as a single source. Identical rows get the same number of copies.
    """
    return build_training_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, even duplicates, into doc_id, ids, n_tokens and lossless.

    Null text produces no token ids.
    """
    return with_step_session(encode(docs, load_model()))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_each_text),
    ("jaccard_join", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet` in the folder.

    Each result is written as Parquet to shared scratch storage and read again, so a lost executor
    costs only the current stage. A stage's input and working files are freed once it is done.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = ScratchFolder(spark, name)
        with temporary_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output.path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.schema(result.schema).parquet(output.path)
        previous_output = output
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    with temporary_scratch():
        run(start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
