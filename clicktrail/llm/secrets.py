"""Secrets in documents, with false positives removed by a random forest.

Candidates are the values given to names like `password` or `api_key`, whatever their
length and characters, tokens with a known issuer's prefix, and long tokens that mix
in digits or capitals. Most are harmless: card and order numbers, versions,
identifiers. A forest trained on findings that people have judged tells them apart by
the candidate's length, how it changes between digits, capitals and small letters, how
much of it dictionary words cover, whether a credential's name or an issuer's prefix
marks it, the path it was found under and the words before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import stored

#: How keys of well-known issuers start.
ISSUED = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{20}|github_pat_|glpat-|[prs]k_(?:live|test)_|sk-[A-Za-z0-9]"
    r"|xox[abeoprs]-|AIza[A-Za-z0-9_-]{30}|npm_[A-Za-z0-9]{20}|hf_[A-Za-z0-9]{20}"
)
#: Long tokens with a digit, with capitals after small letters, or with an issuer's prefix.
TOKEN = re.compile(
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{12})"
    rf"(?:(?=[A-Za-z_+/-]*[0-9])|(?=[A-Za-z_+/-]{{16}})(?=[A-Za-z_+/-]*[a-z][A-Z])|(?={ISSUED.pattern}))"
    r"[A-Za-z0-9_+/-]+"
)
#: What a credential's name has in it; finding these first is much faster than a search for the pattern below.
CREDENTIAL_WORDS = ("pass", "pwd", "secret", "token", "credential", "key", "bearer")
KEYS = ("api", "access", "private", "auth", "account", "encryption", "signing", "master")
#: A credential's name and what gives it a value: `password=`, `"api_key": `, `<secret>`, `--token `, `Bearer `.
CREDENTIAL = re.compile(
    r"(?:passw(?:or)?d|passphrase|passcode|(?<![a-z])pass(?![a-z])|pwd|secret|token|credential"
    rf"|(?:{'|'.join(f'(?<={key})|(?<={key}[_. -])' for key in KEYS)})key)"
    r"(?:[\w.-]*[\"'\]]*[ \t]*(?:=>|:=|==?|[:>])[ \t]*"
    r"|(?:(?<=--password)|(?<=--token)|(?<=--secret)|(?<=--api-key))[ \t]+)"
    r"(?:bearer[ \t]+|basic[ \t]+)?|\bbearer[ \t]+",
    re.IGNORECASE,
)
#: What follows a name with a value, right after the whole word.
GIVES_VALUE = re.compile(r"""["'\]]*[ \t]*[=:>]""")
NAME_REST = re.compile(r"[\w.-]*")
LONGEST_CREDENTIAL = 12
#: The value: all between quotes or tags, or up to white space, without the punctuation of the sentence.
VALUE = re.compile(
    r"""\"((?:[^"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|(?<=[^=]>)([^<>\n]+)(?=</)"""
    r"""|["']?([^\s<]*[^\s<.,;:)\]}"'])"""
)
WORD = re.compile(r"[^\W\d_]+")
#: Characters before a candidate in which its neighbouring words are looked for.
CONTEXT = 40
#: Neighbouring words and paths are told apart by a hash of so many values.
NEIGHBOURS, PATHS = 16, 8
#: Judged findings to train on at most, drawn by a hash.
TRAINING_FINDINGS = 20_000
#: Words of the dictionary: the most frequent ones of at least 4 letters.
DICTIONARY_WORDS = 20_000

NUMBERS = ["length", "digits", "changes", "distinct", "covered", "named", "issued", *[f"near{i}" for i in range(NEIGHBOURS)], "path"]


def frequent_words(documents: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The corpus's own dictionary of about `most` words, counted over all documents.

    Only these words reach the driver. Of the least frequent ones that still have room, a
    hash draws as many as fit.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, int] = {}
            for text in batch["text"]:
                for word in (text.as_py() or "").lower().split():
                    if len(word) >= 4 and word.isalpha():
                        seen[word] = seen.get(word, 0) + 1
            yield pa.record_batch([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = stored(
        documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    # How many words are about as frequent; a few hundred levels cover any corpus.
    level = F.floor(16 * F.log2("n"))
    left, levels = most, {row.level: row["count"] for row in counts.groupBy(level.alias("level")).count().collect()}
    lowest = None
    for lowest in sorted(levels, reverse=True):
        if levels[lowest] >= left:
            break
        left -= levels[lowest]
    if lowest is None:
        return []
    drawn = F.pmod(F.xxhash64("word"), F.lit(levels[lowest])) < left
    words = counts.filter((level > lowest) | ((level == lowest) & drawn))
    return sorted(row["word"] for row in words.select("word").collect())


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Where the values of named credentials start and end, in order and without overlap."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have longer small forms
        lower = "".join(c.lower() if c.isascii() else c for c in text)
    places = []
    for word in CREDENTIAL_WORDS:
        at = lower.find(word)
        while at >= 0:
            places.append(at)
            at = lower.find(word, at + 1)
    reached, word_end, gives = 0, 0, False
    for at in sorted(places):
        if at < reached:
            continue
        if at >= word_end:
            word_end = NAME_REST.match(text, at).end()
            gives = GIVES_VALUE.match(text, word_end) is not None
        if not gives and word_end - at > LONGEST_CREDENTIAL:
            continue
        if name := CREDENTIAL.match(text, at):
            if value := VALUE.match(text, name.end()):
                start, reached = value.span(value.lastindex)
                yield start, reached
            else:
                reached = word_end  # the rest of the word has the same missing value


def candidates_in(text: str) -> list[tuple[int, str, bool]]:
    """Where each candidate starts, its text, and whether it is a named credential's value; none overlap."""
    values = list(credential_values(text))
    found = [(start, text[start:end], True) for start, end in values]
    passed = 0
    for token in TOKEN.finditer(text):
        while passed < len(values) and values[passed][1] <= token.start():
            passed += 1
        if passed == len(values) or token.end() <= values[passed][0]:
            found.append((token.start(), token[0], False))
    return sorted(found)


def measures(found: str, named: bool, before: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """The values of NUMBERS for one candidate."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in found]
    covered = sum(len(w) for w in WORD.findall(found.lower()) if w in dictionary)
    near = [0.0] * NEIGHBOURS
    for word in WORD.findall(before.lower())[-2:]:
        near[xxhash.xxh32_intdigest(word) % NEIGHBOURS] = 1.0
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return [
        float(len(found)), kinds.count("d") / len(found), changes / len(found), len(set(found)) / len(found),
        covered / len(found), float(named), float(ISSUED.match(found) is not None), *near, float(xxhash.xxh32_intdigest(path) % PATHS),
    ]


def secret_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Every candidate of every document: doc_id, start (character), candidate, before, and its measures."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_words(documents))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = frozenset(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text, path in zip(batch["doc_id"].to_pylist(), batch["text"], batch["path"].to_pylist()):
                whole = text.as_py() or ""
                for start, candidate, named in candidates_in(whole):
                    before = whole[max(0, start - CONTEXT) : start]
                    numbers = measures(candidate, named, before, path or "", dictionary)
                    rows.append((doc_id, start, candidate, before, *numbers))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema.names)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("candidate", pa.string()), ("before", pa.string()),
        *[(name, pa.float64()) for name in NUMBERS],
    ])
    return documents.select(F.col("doc_id").cast("bigint"), "text", F.col(path_column).alias("path")).mapInArrow(
        find,
        "doc_id bigint, start bigint, candidate string, before string, "
        + ", ".join(f"{name} double" for name in NUMBERS),
    )


def judge_candidates(candidates: DataFrame, findings: DataFrame, max_findings: int = TRAINING_FINDINGS) -> DataFrame:
    """Each candidate with the probability that it is a secret: doc_id, start, candidate, probability, secret.

    `findings` (doc_id, start, is_secret) are candidates that were judged; rows with a NULL
    are left out. Without findings of both kinds every candidate is reported, as a scanner
    without a filter does. No candidates give no rows.
    """
    judged = findings.filter("doc_id IS NOT NULL AND start IS NOT NULL AND is_secret IS NOT NULL")
    sample = judged.select("doc_id", "start", F.col("is_secret").cast("double").alias("label")).orderBy(
        F.xxhash64("doc_id", "start"), "label"
    ).limit(max_findings)
    rows = candidates.join(F.broadcast(sample), ["doc_id", "start"]).select("label", *NUMBERS).toPandas()
    results = ["doc_id", "start", "candidate"]
    if rows["label"].nunique() < 2:
        return candidates.select(*results, F.lit(1.0).alias("probability"), F.lit(True).alias("secret"))
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    assemble = VectorAssembler(inputCols=NUMBERS, outputCol="numbers")
    train = assemble.transform(candidates.sparkSession.createDataFrame(rows).coalesce(1))
    forest = RandomForestClassifier(
        featuresCol="numbers", labelCol="label", numTrees=20, maxDepth=6, seed=1, probabilityCol="probabilities"
    ).fit(train)
    probability = vector_to_array("probabilities")[1]
    return forest.transform(assemble.transform(candidates)).select(
        *results, probability.alias("probability"), (probability >= 0.5).alias("secret")
    )
