"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, docs, folder) and works on all that the stage before
kept: documents without a recognisable language go, toxic documents go, one
document of each near-duplicate group stays, secrets are replaced in the texts,
and what remains is packed into sequences of 2048 tokens.
"""

from pyspark.sql import functions as F

from cellpulse.llm.language import fit_language_filters, recognise_languages
from cellpulse.llm.packing import pack_documents
from cellpulse.llm.secrets import redacted, scan_unseen, with_findings
from cellpulse.llm.simhash import keep_first
from cellpulse.llm.tokens import tokenizer_path
from cellpulse.llm.toxicity import fit_toxicity, score_toxicity
from cellpulse.session import materialize


def with_row(docs):
    """(doc, text): whole rows as one column, so that no column of theirs meets an operator's."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")


def known_language(spark, docs, folder):
    """Drop documents without any letter and those in none of the languages that documents name.

    If no document names its language, all with letters stay.
    """
    found = recognise_languages(with_row(docs), fit_language_filters(docs))
    return found.where("recognised").select("doc.*")


def not_toxic(spark, docs, folder):
    """Drop documents that are more likely toxic than not; those without text stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic"))
    return score_toxicity(with_row(docs), model).where("predicted = 0").select("doc.*")


def one_of_each(spark, docs, folder):
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat this id stay, and so do rows without an id.
    """
    return keep_first(docs).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_secrets(spark, docs, folder):
    """Replace secrets in the texts by what kind of secret stood there; ``n_chars`` follows."""
    found = with_findings(with_row(docs), materialize(scan_unseen(docs), "secret-ledger"))
    clean = found.select("doc.*", redacted(F.col("text"), F.col("spans")).alias("clean text"))
    changed = {"text": F.col("clean text"), "n_chars": F.length("clean text").cast("long")}
    return clean.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def packed(spark, docs, folder):
    """Token ids of all documents, placed in as few sequences as possible."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark, folder):
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
