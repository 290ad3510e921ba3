"""The corpus operators applied to whole tables; each job is ``job(spark, base_dir) -> DataFrame``.

Documents whose key has a certain CRC-32 remainder are held out from learning, so that scores of
unseen documents can be told apart in the results. The environment variable ``TOKENIZER_DIR`` names the
folder with the tokenizers' files, on the driver and on executors.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.centroids import centroid_clusters
from tabwright.llm.chat import format_chats, read_chats
from tabwright.llm.exact_dedup import exact_copies
from tabwright.llm.frames import save
from tabwright.llm.language import learn_languages
from tabwright.llm.ngrams import score_texts
from tabwright.llm.packing import WORDS, pack_documents
from tabwright.llm.pieces import PIECES, decode_pieces, encode_pieces
from tabwright.llm.quality import features, learn_quality
from tabwright.llm.repeats import remove_repeats
from tabwright.llm.runs import collapse_runs
from tabwright.llm.simhash import simhash_groups
from tabwright.llm.vectors import vector_groups
from tabwright.llm.warc import read_warc, write_warc
from tabwright.session import work_path
from tabwright.sources import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's key falls into the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def spaced(text: Column) -> Column:
    """The words of a text, joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    featured = save(docs.select("doc_id", features("text").alias("features"), held_out(5, 0).alias("held_out")), "features")
    model = learn_quality(featured.where("NOT held_out"), read_table(spark, base_dir, "labels"))
    return (featured.select("doc_id", "held_out", model.column(F.col("features")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


#: What ``exact_document_copies`` returns, for a table ``documents``.
EXACT_DOCUMENT_COPIES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A to Z, and which one stays."""
    return exact_copies(read_table(spark, base_dir, "documents"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as SentencePiece identifiers, and whether decoding them gives its text back."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = docs.withColumn("ids", encode_pieces(F.col("text"), tokenizer_file(PIECES)))
    coded = coded.withColumn("decoded", decode_pieces(F.col("ids"), tokenizer_file(PIECES)))
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), (F.col("decoded") == F.col("text")).alias("round_trip"))


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations whose turns follow one another, as reply trees without branches."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    placed = conversations.select("conv_id", "role", "text", place.alias("n"))
    node = lambda n: F.struct("conv_id", n.alias("n"))
    return placed.select(F.col("conv_id").alias("tree"), node(F.col("n")).alias("node"),
                         F.when(F.col("n") > 1, node(F.col("n") - 1)).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as chats, read them back, and return sizes and digests of what was read."""
    chats = read_chats(format_chats(threads(conversations)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return chats.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"))


def document_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from those not held out."""
    fold = held_out(7, 2)
    scored = score_texts(read_table(spark, base_dir, "documents"), ~fold)
    return scored.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine similarity is at least 0.98."""
    return vector_groups(read_table(spark, base_dir, "embeddings"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2,048 tokens, with a checksum of each piece's tokens."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file(WORDS))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                           .when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int"))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.get(longest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2(spaced(F.col("text")), 256).alias("collapsed_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document loses to earlier documents' passages of 50 words, and what is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(spaced(F.col("text")), 256).alias("kept_sha256"))


def near_document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash_groups(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the languages given for those not held out."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out(3, 1))
    found = learn_languages(docs.where("NOT held_out")).column(F.col("text"))
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and tell which pages repeat another one's payload."""
    pages, path = read_table(spark, base_dir, "pages"), work_path(spark, "archives")
    write_warc(pages, path)
    number = lambda c: F.regexp_extract(c, r"(-?\d*)$", 1).try_cast(pages.schema["page_id"].dataType)
    found = save(read_warc(spark, path).select(
        number("record_id").alias("page_id"), F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest")), "records")
    responses = found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest")).distinct()
    revisits = found.where("record_type = 'revisit'").join(responses, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    own = found.where("record_type = 'response'").withColumnsRenamed({"bytes": "payload_bytes", "digest": "payload_digest"})
    return own.select(columns).union(revisits.select(columns))


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's cluster of eight and its distance, with each cluster's total and final centroid."""
    found, centroids = centroid_clusters(read_table(spark, base_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    found = save(found, "clusters")
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.join(spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string"), "cluster")
    whole = F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))
    return found.join(F.broadcast(totals.withColumn("inertia", whole)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
