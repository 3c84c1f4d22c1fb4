"""Finding documents that are a known licence, whatever their spelling and layout.

The licence text and the document are brought to one canonical form, in which case,
punctuation, copyright notices and equivalent spellings don't matter, and the digests of
the canonical texts are joined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence readers treat as the same word.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze",
    "artefact": "artifact", "authorisation": "authorization", "authorised": "authorized",
    "calibre": "caliber", "cancelled": "canceled", "capitalisations": "capitalizations",
    "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize",
    "judgement": "judgment", "labelling": "labeling", "labour": "labor", "licence": "license",
    "licences": "licenses", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "noncommercial": "non commercial", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize",
    "owner": "holder", "owners": "holders", "percent": "per cent", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "sublicence": "sub license", "sublicense": "sub license",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful",
    "https": "http",
}
# Words with which a licence goes on after its copyright notices, and other ends of a notice.
GOES_ON = (r"(?:permission\s+(?:is|to)\b|redistribution\s+and\s+use|everyone\s+is\s+permitted"
           r"|licensed\s+under|this\s+(?:program|library|software|file|work|is)\b"
           r"|all\s+rights\s+reserved|(?:the\s+)?(?:mit|isc|bsd|apache|gnu|mozilla)\s"
           r"|gnomovision\s+comes|copyright\b|\(c\)\s*\d{4}|©|\Z)")
YEAR = r"(?:\d{4}|<year>|\[yyyy\]|\{yyyy\}|yyyy\b|year\b|19[xy]{2}\b)"
# A mark with its years and the holder behind it. No line break tells where the holder ends, as
# texts may be wrapped anywhere; a whole sentence is not a holder.
# Names are as many as there are holders; up to 200 characters of other text may follow them.
SENTENCE = rf"\.\s+(?!{GOES_ON})(?-i:[A-Z][a-z]+\s+[a-z]+\s+[a-z]+)"
NAME = (rf"(?!{GOES_ON}|\S*{SENTENCE})(?:(?-i:[^\sa-z])\S*|and|of|the|for|de|van|von|et|al\.?|others"
        rf"|authors|contributors)\s+")
COPYRIGHT_NOTICE = re.compile(
    rf"(?:copyright\s*(?:(?:\(c\)|©)\s*)+|copyright\s+(?={YEAR})|(?:\(c\)|©)\s*(?={YEAR})"
    rf"|copyright\s+(?=[^;:]{{1,60}}\b(?:\d{{4}}|permission\s+(?:is|to)|redistribution\s+and)\b))"
    rf"(?:{YEAR}[\s,–-]*)*"
    rf"(?:(?:{NAME})*+(?:(?!{GOES_ON}|{SENTENCE}).){{0,200}}(?={GOES_ON}))?"
    r"|all\s+rights\s+reserved\b", re.IGNORECASE | re.DOTALL)
# The organisation whose name may not be used to promote products.
ENDORSER = re.compile(r"\bneither the names? of (?:(?! nor the names of | neither ).)+"
                      r" nor the names of (?:its|any|their|other)\b")
# BSD clauses are published with numbers, letters or bullets.
CLAUSE_MARK = re.compile(r"\b[1-4a-d] (?=redistributions (?:of|in) |neither the name )")
# Headings under which licences are published that have none of their own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC License (ISCL)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License",
                     'BSD 3-Clause "New" or "Revised" License', "BSD License", "The BSD License"],
}
WORD = re.compile(r"[^\W_]+")
# What follows these words tells how to apply a licence; many projects leave it out.
LAST_WORDS = "END OF TERMS AND CONDITIONS"


def canonical(text: str | None) -> str:
    """Words of a text in lower case, without copyright notices, in one spelling each."""
    words = WORD.findall(COPYRIGHT_NOTICE.sub(" ", text or "").lower())
    text = ENDORSER.sub("neither the name of", " ".join(map(EQUIVALENT_WORDS.get, words, words)))
    return CLAUSE_MARK.sub("", text)


def canonical_digests(texts: DataFrame) -> DataFrame:
    """``id`` and SHA-256 ``digest`` of the canonical ``text`` of every row; null without words."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (canonical(text.as_py()) for text in batch.column("text"))
            digests = [hashlib.sha256(w.encode()).hexdigest() if w else None for w in words]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.string())],
                                             names=["id", "digest"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(compute, f"id {id_type}, digest string")


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences that come with the package.

    A licence has a row for each of its wordings (files named ``licence_wording.txt``), and
    for each of these under each usual title. One with an appendix is also known without it.
    """
    folder = resources.files("riskframe.llm") / "licence_texts"
    rows = []
    for file in sorted(folder.iterdir(), key=lambda file: file.name):
        licence, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        rows += [(licence, f"{title}\n\n{text}") for title in TITLES.get(licence, [])]
        rows.append((licence, text))
        terms, last, _ = text.partition(LAST_WORDS)
        if last:
            rows += [(licence, terms), (licence, terms + last)]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Look every whole text up among the canonical digests of ``licences``.

    Returns per row ``id``, ``digest`` and ``licence``, null where the text is no known
    licence. Texts without a word are never a licence. Of licences with one canonical text,
    the first by name is given. Repeated rows give repeated results.
    """
    known = (canonical_digests(licences.withColumnRenamed("licence", "id")).dropna()
             .groupBy(F.col("digest").alias("known")).agg(F.min("id").alias("licence")))
    rows = canonical_digests(docs.select(F.col(id_col).alias("id"),
                                         F.col(text_col).cast("string").alias("text")))
    return (rows.join(known, rows["digest"] == known["known"], "left")
            .select("id", "digest", "licence"))
