"""Licences of documents, looked up by the digests of canonical texts.

A licence is copied in many spellings: other case, line breaks, punctuation and
quotes, other copyright lines, British or American words.  The canonical form
has none of these differences, so equal licences have equal digests and one hash
join with the digests of known texts finds them.  Every whole document is looked
up, and so is every paragraph and line of it, as most texts merely end with a
notice.  Known texts too long to be a mere mention are found anywhere, however the
text around them is divided: code follows a licence header without a blank line.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, read_corpus
from bazaar.llm.license_texts import known_texts

#: Spellings that mean the same in a licence, after punctuation is gone.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("organisation", "organization"),
    ("authoris", "authoriz"), ("recognis", "recogniz"), ("utilis", "utiliz"), ("favour", "favor"),
    ("acknowledgement", "acknowledgment"), ("judgement", "judgment"), ("whilst", "while"),
    ("per cent", "percent"), ("non commercial", "noncommercial"), ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"), ("https", "http"),
]
#: Known texts of so many words are found anywhere in a document.
PASSAGE_WORDS = 20
#: BSD licences name their holder in the terms.
_HOLDER = (r"neither the name of (.{1,100}?) nor the names of", "neither the name of the copyright holder nor the names of")
_PROVIDER = (r"software is provided by the (regents|authors?|copyright holders?)( and contributors)? as is",
             "software is provided by the copyright holders and contributors as is")
_LIABLE = (r"in no event shall the (regents|authors?|copyright holders?)( or contributors)? be liable for any direct",
           "in no event shall the copyright holder or contributors be liable for any direct")
#: Terms have lines that start alike: items (c) of lists, and whole texts in one line.
_COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}\n(©]*(copyright\b(?=.*([0-9]{4}|©|\(c\)))|\(c\)(?=.*[0-9]{4})|©|all rights reserved)"
                   r"[^\n]{0,200}(\n|$)")


def canonical(text: Column) -> Column:
    """The text without case, punctuation and copyright lines, in one spelling; lines stay apart."""
    text = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(text, r" ?\n ?", "\n")
    for other, usual in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    return F.btrim(text, F.lit(" \n"))


def one_line(text: Column) -> Column:
    text = F.regexp_replace(text, r"\n+", " ")
    for other, usual in SPELLINGS:
        if " " in other:  # may have been divided by a line break
            text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def without_holder(text: Column) -> Column:
    """A canonical text in one line, with the usual words for whoever a BSD licence names."""
    usual = text
    for pattern, words in (_HOLDER, _PROVIDER, _LIABLE):
        usual = F.regexp_replace(usual, pattern, words)
    return F.when(F.contains(text, F.lit("redistribution and use in source and binary forms")), usual).otherwise(text)


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def passages_among(known: list[str]) -> Callable[[Column], Column]:
    """Those of the ``known`` passages that a text holds, both canonical and in one line."""
    # The beginning is rare enough to spare most texts the search for the whole.
    wanted = [(f" {passage} "[:60], f" {passage} ", passage) for passage in known]

    @F.arrow_udf("array<string>")
    def passages(texts: pa.Array) -> pa.Array:
        padded = (f" {t.as_py() or ''} " for t in texts)
        return pa.array([[p for head, whole, p in wanted if head in text and whole in text] for text in padded],
                        pa.list_(pa.string()))

    return passages


def default_licenses(spark: SparkSession) -> DataFrame:
    names, texts = zip(*known_texts(), strict=True)
    return spark.createDataFrame(pa.table({"license": names, "text": texts}))


def with_licenses(docs: DataFrame, name: str, known: DataFrame | None = None) -> DataFrame:
    """``docs`` with one more column ``name``: the sorted licences found in each text.

    ``known`` has columns license and text; several texts may name one licence.
    Its long texts are held in memory.
    The column is an empty array where nothing is found, in null and empty texts
    and where doc_id is null.  Rows that share a doc_id have the licences of all
    of them.
    """
    known = default_licenses(docs.sparkSession) if known is None else known
    known = (known.where("license IS NOT NULL")
             .select("license", without_holder(one_line(canonical(F.col("text")))).alias("text")).where("text <> ''"))
    digests = known.select("license", digest(F.col("text")).alias("digest")).distinct()
    long_texts = known.where(F.size(F.split("text", " ")) >= PASSAGE_WORDS).select("text").distinct().collect()
    passages = passages_among([r["text"] for r in long_texts])
    pieces = F.array_distinct(F.concat(
        F.array(one_line(F.col("text"))), F.transform(F.split("text", r"\n\n+"), one_line), F.split("text", r"\n"),
        passages(without_holder(one_line(F.col("text"))))))
    owner = fresh_name(docs, "owner")
    found = (docs.select(F.col("doc_id").alias(owner), canonical(F.col("text")).alias("text"))
             .select(owner, F.explode(pieces).alias("piece")).where("piece <> ''")
             .select(owner, digest(F.col("piece")).alias("digest"))
             .join(digests, "digest").groupBy(owner)
             .agg(F.array_sort(F.collect_set("license")).alias(name)))  # at most all licences
    # A column of docs may have the same name as the new one, which replaces it.
    return (docs.drop(name).join(found, F.col("doc_id") == F.col(owner), "left").drop(owner)
            .withColumn(name, F.coalesce(name, F.array().cast("array<string>"))))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names or holds."""
    docs = read_corpus(spark, base_dir, "documents")
    texts = docs.select("doc_id", "text")
    return with_licenses(texts, "licenses").select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
