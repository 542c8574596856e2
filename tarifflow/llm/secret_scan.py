"""Credentials in text: wide patterns find candidates, a random forest removes the false ones."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarifflow.sources import read_table

# Any long run of the characters that keys are written in, with '=' only as padding at its end, and whole
# private key blocks.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.~-])[A-Za-z0-9+/_.~-]{16,}(?:={1,2}(?![A-Za-z0-9+/_.~=-]))?"
                       r"|-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----", re.DOTALL)
BEFORE, AFTER = 48, 16
MASK = "[secret]"

# Words before a value that suggest a credential, and words that suggest a harmless code.
SECRET_WORDS = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential", re.I)
HARMLESS_WORDS = re.compile(r"commit|sha-?\d|md5|hash|checksum|digest|integrity|uuid|guid|revision|etag|example", re.I)
# A value of any length that is assigned to a name with such a word. An '&' ends it only outside quotes.
ASSIGNED = re.compile(rf"(?:{SECRET_WORDS.pattern})[\w.-]{{0,64}}+[\"']?\s*+(?:=>|:=|[=:])\s*+"
                      r"(?:\"([^\"\s]+)\"|'([^'\s]+)'|([^\s\"'&]+))", re.I)
# Values that stand for a secret kept elsewhere, or for none: variables, calls, types and fillers.
PLACEHOLDER = re.compile(r"[$%]\w*|[$%]?[{<(\[].*|[\w.]+[(\[].*|(.)\1*|none|null|nil|true|false|undefined|str(ing)?|text|bytes", re.I)
# Common word parts of English, German, French, Spanish and program code.
WORD_PARTS = ("able about access action after algorithm application array base block bank call class client code comment "
              "config content control count create data date default delete description device direct document down "
              "error event example field file first form from function group handler have home image import index info "
              "input interface item label language length level library light line link list local long main manager "
              "menu message method model module month name network number object open option order other output page "
              "path place point port position private process product project public query read record report request "
              "result return right search section select server service session setting simple size small source start "
              "state status string style system table target test text that the there thing time tion title type update "
              "user value version view water when which width window with word work world write year your und der die das "
              "ein nicht mit ver schaft keit heit lich ung isch gen les des une est que pour ment eur aire los las del por "
              "para cion dad mente ado").split()
_WORDS = re.compile("|".join(sorted(WORD_PARTS, key=len, reverse=True)), re.I)
FEATURES = ["length", "entropy", "digits", "capitals", "class_changes", "vowel_changes", "words", "slashes", "separators",
            "after_path", "secret_words", "harmless_words", "assigned", "hex", "key_block", "placeholder"]


def describe(before: str, value: str, after: str) -> list[float]:
    """The features of a candidate, in the order of ``FEATURES``."""
    size = len(value)
    kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value)
    vowels = [c in "aeiou" for c in value.lower() if c.isalpha()]
    return [math.log(size), -sum(n / size * math.log2(n / size) for n in Counter(value).values()),
            kinds.count("d") / size, kinds.count("u") / size,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            sum(a != b for a, b in zip(vowels, vowels[1:])) / size,
            sum(len(w) for w in _WORDS.findall(value)) / size, value.count("/") / size,
            sum(map(value.count, "._-~")) / size, float(bool(re.search(r"[/\\:@]\S*$", before))),
            float(bool(SECRET_WORDS.search(before))), float(bool(HARMLESS_WORDS.search(before))),
            float(bool(re.search(r"[=:]\s*[\"']?$", before)) + (after[:1] in ("'", '"'))),
            float(all(c in string.hexdigits for c in value)), float(value.startswith("-----BEGIN")),
            float(bool(PLACEHOLDER.fullmatch(value)))]


def candidates(text: str | None) -> Iterator[tuple[int, int, list[float]]]:
    """Start, stop and features of every candidate in a text, in order; candidates may overlap."""
    spans = {match.span() for match in CANDIDATE.finditer(text or "")}
    for match in ASSIGNED.finditer(text or ""):
        start, stop = match.span(match.lastindex)
        if match.lastindex == 3:
            stop = start + len(match[3].rstrip(",;.)}]"))
        if stop > start:
            spans.add((start, stop))
    for start, stop in sorted(spans):
        yield start, stop, describe(text[max(0, start - BEFORE):start], text[start:stop], text[stop:stop + AFTER])


def starter_findings(n: int = 4000, seed: int = 7) -> list[tuple[str, str, str, bool]]:
    """Labelled findings made by rule, for a first forest: text before, value, text after, and whether secret.

    Values are random in the formats that keys, hashes, paths, names and long words have. Findings that
    people have reviewed make a better forest for their own texts.
    """
    rng = random.Random(seed)
    run = lambda chars, low, high=None: "".join(rng.choices(chars, k=rng.randint(low, high or low)))
    hexadecimal = lambda: run(rng.choice(["0123456789abcdef", "0123456789ABCDEF"]), rng.choice([32, 40, 64]))
    base62, filler = string.ascii_letters + string.digits, lambda: " ".join(rng.choices(WORD_PARTS, k=3))
    syllables = lambda: "".join(run("bcdfghlmnprstvwz", 0, 2) + run("aeiou", 1, 2) + run("nrstlm", 0, 2) for _ in range(rng.randint(5, 14)))
    key_word = lambda: rng.choice(["token", "secret", "api_key", "apikey", "password", "access_key", "auth_token", "Authorization: Bearer"])
    setting = lambda: rng.choice(["{} = \"", "{}=", "{}: ", "{}: '", "\"{}\": \"", "{} "]).format(rng.choice([str.upper, str.lower, str])(key_word()))
    quoted = lambda: rng.choice(["{} = \"", "{}='", "\"{}\": \""]).format(rng.choice([str.upper, str.lower])(key_word()))
    plain = lambda: rng.choice(["{}=", "{} = ", "{}: "]).format(rng.choice([str.upper, str.lower])(key_word()))
    password = lambda: "".join(rng.sample(p := rng.choice(WORD_PARTS) + run(base62 + "!#*?@", 1, 7) + run(string.digits, 1, 3), len(p)) if rng.random() < 0.5
                               else [rng.choice(WORD_PARTS), run(string.digits, 1, 4), run("!#*?@", 0, 2)])
    secret = [lambda: (setting(), hexadecimal()), lambda: (quoted(), password()), lambda: (plain(), password()), lambda: (setting(), run(base62, 20, 64)),
              lambda: (setting(), run(base62 + "+/", 40, 88) + rng.choice(["", "=", "=="])),
              lambda: (rng.choice([" ", "key ", "= "]), rng.choice(["AKIA", "ghp_", "sk_live_", "xoxb-", "glpat-"]) + run(base62, 16, 40)),
              lambda: (" ", "-----BEGIN PRIVATE KEY-----\n" + run(base62 + "+/", 200, 900) + "\n-----END PRIVATE KEY-----")]
    harmless = [lambda: (rng.choice(["commit ", "sha256:", "md5 ", "checksum = ", "revision ", "etag: \"", "hash: "]), hexadecimal()),
                lambda: (" ", rng.choice([str.upper, str.title, str, str])(syllables())), lambda: (rng.choice([" ", setting()]), "_".join(rng.choices(WORD_PARTS, k=5))),
                lambda: (rng.choice([" ", "https://", "from /"]), "/".join(rng.choices(WORD_PARTS, k=5)) + rng.choice(["", ".html", ".py"])),
                lambda: (" ", "".join(w.title() for w in rng.choices(WORD_PARTS, k=5))), lambda: (" ", run(string.digits, 16, 24)),
                lambda: (rng.choice([" ", setting()]), run("x", 16, 40)), lambda: (" ", run(rng.choice("-=_."), 16, 80)),
                lambda: (rng.choice(["uuid ", " ", "id="]), "-".join(run("0123456789abcdef", k) for k in (8, 4, 4, 4, 12))),
                lambda: ("www.", ".".join(rng.choices(WORD_PARTS, k=5))), lambda: (" ", "-".join(rng.choices(WORD_PARTS, k=5))),
                lambda: (plain(), rng.choice(WORD_PARTS)), lambda: (" ", rng.choice([str.upper, str.lower])("_".join([*rng.choices(WORD_PARTS, k=2), *rng.choices(["secret", "access", "token", "key", "password"], k=2)]))),
                lambda: (rng.choice([plain, quoted])(), rng.choice(["${{{}}}", "${}", "<{}>", "get_{}()", "{}[0]", "None", "null", "string", "*****", "xxxx"]).format(rng.choice(WORD_PARTS)))]
    out = []
    for i in range(n):
        before, value = rng.choice(secret if i % 2 else harmless)()
        out.append((f"{filler()} {before}", value, rng.choice(["\"", "'", " ", "\n"]) + filler(), bool(i % 2)))
    return out


class Forest:
    """The trees of a fitted random forest as nested tuples, so that tasks judge what they find at once."""

    def __init__(self, trees: list):
        self.trees = trees

    def share(self, features: list[float]) -> float:
        """Share of the trees that take a candidate for a secret."""
        votes = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                feature, threshold, left, right = node
                node = left if features[feature] <= threshold else right
            votes += node
        return votes / len(self.trees)


def secrets(text: str | None, forest: Forest, least: float) -> list[tuple[int, int, float]]:
    """Start, stop and score of the candidates that are secrets; those that overlap are one."""
    found: list[tuple[int, int, float]] = []
    for start, stop, features in candidates(text):
        if (score := forest.share(features)) >= least:
            if found and start < found[-1][1]:
                first, last, other = found.pop()
                start, stop, score = first, max(last, stop), max(other, score)
            found.append((start, stop, score))
    return found


def fit_forest(findings: DataFrame, trees: int = 30, depth: int = 7) -> Forest:
    """Learns from reviewed findings: ``before``, ``value``, ``after`` (strings) and ``secret`` (boolean).

    Rows with a null value or label are left out.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, value, after, secret = (c.to_pylist() for c in batch.columns)
            rows = [describe((b or "")[-BEFORE:], v, (a or "")[:AFTER]) for b, v, a in zip(before, value, after)]
            yield pa.RecordBatch.from_pydict({"values": pa.array(rows, pa.list_(pa.float64())),
                                              "label": pa.array(map(float, secret), pa.float64())})

    rows = (findings.select("before", "value", "after", "secret").where("length(value) > 0 AND secret IS NOT NULL")
            .mapInArrow(features, "values array<double>, label double")
            .select(array_to_vector("values").alias("features"), "label"))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(rows)

    def read(node):
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return Forest([read(tree._call_java("rootNode")) for tree in model.trees])


def starter_forest(spark: SparkSession) -> Forest:
    """A forest learned from :func:`starter_findings`."""
    return fit_forest(spark.createDataFrame(starter_findings(), "before string, value string, after string, secret boolean")
                      .coalesce(1))


def find_secrets(docs: DataFrame, forest: Forest, least: float = 0.5) -> DataFrame:
    """The secrets in every whole text: ``doc_id``, ``start``, ``length`` (in characters) and ``score``.

    ``score`` is the share of trees that agree, at least ``least``. A null or empty text has none;
    repeated rows are reported again; an empty table gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, start, stop - start, score) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for start, stop, score in secrets(text, forest, least)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                    names=["doc_id", "start", "length", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, start long, length long, score double")


def mask_secrets(docs: DataFrame, forest: Forest, least: float = 0.5) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all rows and columns stay."""

    def mask(text: str | None) -> str | None:
        parts, end = [], 0
        for start, stop, _ in secrets(text, forest, least):
            parts += [text[end:start], MASK]
            end = stop
        return "".join([*parts, text[end:]]) if parts else text

    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask)

    return docs.withColumn("text", F.pandas_udf(masked, StringType())("text"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all documents."""
    return find_secrets(read_table(spark, data_dir, "documents"), starter_forest(spark))
