"""The operators of this package, applied to the tables of a data folder with their usual parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcost.config import checkpoint_dir
from cropcost.llm import (
    decontamination, licenses, near_duplicates, packing, pseudonyms, quality_model, quality_rules, token_counts, url_filter, web_archive,
    window_packing,
)
from cropcost.sources.tables import read_table

#: Policy for page URLs.
URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
PSEUDONYM_KEY_SETTING = "spark.cropcost.pseudonym.key"
TEST_FOLDS = 5


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A file of public tokenizers; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_pair_vocabulary(folder: str | None = None) -> str:
    with open(vocabulary_file("byte_bpe_50k.json", folder), encoding="utf-8") as file:
        return file.read()


def word_vocabulary(folder: str | None = None) -> str:
    with open(vocabulary_file("word_bpe_49k.json", folder), encoding="utf-8") as file:
        return file.read()


def unigram_scores(folder: str | None = None) -> dict[bytes, int]:
    """The word pieces of a public vocabulary, scored by their order in it."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model", folder))
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return token_counts.zipf_scores([model.id_to_piece(i).encode() for i in plain])


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is kept from training to measure the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % TEST_FOLDS == 0


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key; a fixed one, which hides nothing from its readers, if none is set."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, "not-a-secret")


def quality_classifier(spark: SparkSession, data_dir: str) -> quality_model.Model:
    labels = read_table(spark, data_dir, "labels")
    return quality_model.train(read_table(spark, data_dir, "documents"), labels.where(~held_out()))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and list its records."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/page-archive/{uuid.uuid4().hex}"
    web_archive.write_archive(read_table(spark, data_dir, "pages"), folder)
    return web_archive.read_index(spark, folder)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence texts and notices in every document."""
    known = (licenses.known_texts(spark, t) for t in (licenses.LICENSES, licenses.NOTICES))
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"), *known)


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced."""
    return pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base figures and the verdict of all quality rules for every document."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's score for every document, and whether the document was kept from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_model.add_score(docs, quality_classifier(spark, data_dir), "score")
    predicted = (F.col("score") >= quality_model.ACCEPT_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by URL rules and by the links of its host."""
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), byte_pair_vocabulary())


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences that keep the documents' order."""
    return window_packing.pack_in_order(read_table(spark, data_dir, "documents"), word_vocabulary())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), unigram_scores())
