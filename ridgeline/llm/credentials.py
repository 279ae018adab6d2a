"""Secret scans: candidate strings, a random forest that drops false findings, and redaction."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices, texts_of, written
from ridgeline.session import ship_package

#: Runs of 12 or more characters that keys, tokens and passwords are written in.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.@~-])[A-Za-z0-9+/_.@~-]{12,}={0,2}")
#: Words that announce a credential.
CREDENTIAL_WORDS = frozenset("password passwd pwd passphrase secret token key apikey api_key "
                             "access_key secret_key auth credential credentials bearer".split())
#: Words in a document's path or source that speak for samples rather than live secrets.
SAMPLE_PATHS = re.compile(r"test|example|sample|mock|fixture|docs?\b", re.I)
#: Formats of well-known credentials: cloud access keys, code-host and chat tokens, web tokens.
KNOWN_FORMAT = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])"
                          r"|gh[pousr]_\w{36,}|xox[abprs]-[\w-]{10,}|sk-\w{20,}|AIza[\w-]{35}"
                          r"|(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)")
#: The password in an address such as scheme://user:password@host.
URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/?#\"<>]+)@")
#: A name and the value it gets, quoted or up to white space or the next name of a list.
ASSIGNMENT = re.compile(r"""(?<![\w-])([\w-]++)["']?\s*+(?::=|=>|={1,3}|:)\s*+"""
                        r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|((?:(?![&;,][\w ]*=)\S)+))""")
#: Names whose values are passwords, and names that also have other values.
PASSWORD_NAME = re.compile(r"(?:.*_)?(?:password|passwd|pwd|passphrase|secret)\d*")
CREDENTIAL_NAME = re.compile(r"(?:.*_)?(?:token|api_?key|(?:access|secret|private)_key|credentials?)\d*"
                             r"|key|auth|bearer")
#: Values that stand for a credential that is kept elsewhere or missing.
PLACEHOLDER = re.compile(r"none|null|nil|true|false|undefined|\*+|<[^>]*>|\$\{.*\}|\{\{.*\}\}"
                         r"|(?:\w+\.)*(?:password|passwd|pwd|passphrase|secret|token)", re.I)
CODE = re.compile(r"[A-Za-z_][\w.]*[(\[].*")
MAIL = re.compile(r"[\w.+~-]+@[\w-]+(?:\.[\w-]+)+")
#: Digests and commits, UUIDs, addresses and file paths: long, mixed and no secrets.
LOOK_ALIKE = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                        r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
                        r"|//[\w-]+(?:\.[\w-]+)*(?:/.*)?|(?:~|\.{0,2})(?:/[\w.@~-]+)+\.[a-z]\w{0,4})", re.I)
BUCKETS = 8
WORD = re.compile(r"[A-Za-z]{4,}")
ASSIGNED = re.compile(r"(?<![\w-])([\w-]+)[\"']?\s*(:=|=>|={1,3}|:)\s*([\"']?)$")
FEATURE_NAMES = ["length", "digits", "upper", "lower", "other", "letter_digit", "digit_letter",
                 "case_change", "distinct", "dictionary", "announced", "in_address", "in_path",
                 "sample_path", *[f"previous_{i}" for i in range(BUCKETS)],
                 *[f"next_{i}" for i in range(BUCKETS)]]


@lru_cache(maxsize=2)
def dictionary(spec: str) -> frozenset[str]:
    """Words of four or more letters in a tokenizer file's vocabulary, in lower case."""
    found = (WORD.fullmatch(t.lstrip("Ġ▁")) for t in json.loads(spec)["model"]["vocab"])
    return frozenset(m[0].lower() for m in found if m)


def _covered(value: str, words: frozenset[str]) -> float:
    """Share of the characters that lie in dictionary words, the longest taken first."""
    n = 0
    for run in WORD.findall(value):
        run, i = run.lower(), 0
        while i < len(run) - 3:
            size = next((k for k in range(min(len(run) - i, 14), 3, -1) if run[i:i + k] in words), 0)
            n += size
            i += size or 1
    return n / len(value)


def _plain(name: str) -> str:
    """A name in lower case with its parts joined by underscores."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).replace("-", "_").lower()


def announces(name: str) -> bool:
    """Whether values of this name are credentials."""
    name = _plain(name)
    return bool(PASSWORD_NAME.fullmatch(name) or CREDENTIAL_NAME.fullmatch(name))


def _hashed(word: str) -> int:
    return sum(word.lower().encode("utf-8", "replace")) % BUCKETS


def _near_credential_word(before: str) -> bool:
    return any(w.strip("\"'=:,.").lower() in CREDENTIAL_WORDS for w in before.split()[-2:])


def describe(before: str, value: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    """The numbers a candidate is judged by, in the order of ``FEATURE_NAMES``."""
    n = len(value)
    kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    steps = [a + b for a, b in zip(kind, kind[1:])]
    assigned = ASSIGNED.search(before)
    near = before.split()[-2:]
    told = announces(assigned[1]) if assigned else _near_credential_word(before)
    out = [n, *[kind.count(k) / n for k in "dulo"],
           sum(s in ("ud", "ld") for s in steps) / n, sum(s in ("du", "dl") for s in steps) / n,
           sum(s in ("ul", "lu") for s in steps) / n, len(set(value)) / n, _covered(value, words),
           float(told), float("@" in value),
           float("/" in value), float(bool(SAMPLE_PATHS.search(path)))]
    sides = [[0.0] * BUCKETS, [0.0] * BUCKETS]
    if near:
        sides[0][_hashed(near[-1])] = 1.0
    if later := after.split()[:1]:
        sides[1][_hashed(later[0])] = 1.0
    return [float(x) for x in (*out, *sides[0], *sides[1])]


def rule_label(before: str, value: str) -> int | None:
    """1 for a certain credential, 0 for a certain false finding, else None.

    Values of password names are certain credentials, those of other credential names if
    they are long and hold a digit. Single words after a colon may be prose, and calls are
    code. Mail addresses, plain numbers, strings of letters alone, digests, UUIDs and paths
    are certain to be none where nothing announces a credential.
    """
    assigned = ASSIGNED.search(before)
    if assigned and announces(assigned[1]):
        if PASSWORD_NAME.fullmatch(_plain(assigned[1])):
            prose = assigned[2] == ":" and value.isalpha()
            return None if not assigned[3] and (prose or CODE.fullmatch(value)) else 1
        return 1 if len(value) >= 12 and re.search(r"\d", value) and "://" not in value else None
    if MAIL.fullmatch(value) or not re.search(r"[A-Za-z]", value) or not re.search(r"\d", value):
        return 0
    return 0 if LOOK_ALIKE.fullmatch(value) and not _near_credential_word(before) else None


def _unwrapped(value: str) -> str:
    """An unquoted value without the punctuation of the sentence or code around it."""
    while value and (value[-1] in "\"'`.,;:" or value[-1] in ")]}>" and
                     "([{<"[")]}>".index(value[-1])] not in value):
        value = value[:-1]
    return value


def candidates(text: str) -> list[tuple[int, int, bool]]:
    """Spans of the strings in a text that could be credentials, and whether they surely are.

    Sure are known formats and passwords in addresses, also within longer strings. Values of
    credential names follow, whatever their length and characters, and then all long strings
    with a digit, as nearly all random ones have. Spans don't overlap: a value assigned to a
    credential name is taken whole, with what it holds.
    """
    sure = [m.span() for m in KNOWN_FORMAT.finditer(text)]
    sure += [m.span(1) for m in URL_PASSWORD.finditer(text) if not PLACEHOLDER.fullmatch(m[1])]
    found = [(a, b, True) for a, b in sure]
    for m in ASSIGNMENT.finditer(text):
        if announces(m[1]):
            a = m.start(m.lastindex)
            value = m[m.lastindex] if m.lastindex < 4 else _unwrapped(m[4])
            b = a + len(value)
            if value and not PLACEHOLDER.fullmatch(value):
                found.append((a, b, any(a <= x and y <= b for x, y in sure)))
    spans: list[tuple[int, int, bool]] = []
    for a, b, certain in sorted(found, key=lambda x: (x[0], -x[1])):
        if spans and a < spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]), certain or spans[-1][2])
        else:
            spans.append((a, b, certain))
    rest = text
    if spans:
        edges = [0, *[x for a, b, _ in spans for x in (a, b)], len(text)]
        rest = "".join(text[a:b] if i % 2 == 0 else " " * (b - a)
                       for i, (a, b) in enumerate(zip(edges, edges[1:])))
    for m in CANDIDATE.finditer(rest):
        value = m[0].rstrip(".")
        if len(value) >= 12 and any(map(str.isdigit, value)):
            spans.append((m.start(), m.start() + len(value), False))
    return spans


def find_candidates(docs: DataFrame, words_file: str, key: str = "doc_id", text: str = "text",
                    path: str = "source") -> DataFrame:
    """(key, start, length, label, features): every candidate in every text.

    ``words_file`` is a tokenizer file whose vocabulary serves as the dictionary. ``label``
    is 1 for sure candidates, else the verdict of ``rule_label``. Null texts have no candidates; null paths are empty.
    """
    with open(words_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(path).cast("string").alias("path"),
                       F.col(text).alias("text"))
    schema = rows.select("key", F.lit(0).alias("start"), F.lit(0).alias("length"),
                         F.lit(None).cast("int").alias("label"),
                         F.array(F.lit(0.0)).alias("features")).schema

    def run(batches):
        words = dictionary(spec.value)
        for batch in batches:
            for part in slices(batch):
                at, made = [], []
                paths = part.column(1).to_pylist()
                for i, t in enumerate(texts_of(part.column(2))):
                    for a, b, sure in candidates(t or ""):
                        before, after = t[max(0, a - 60):a], t[b:b + 40]
                        at.append(i)
                        made.append((a, b - a, 1 if sure else rule_label(before, t[a:b]),
                                     describe(before, t[a:b], after, paths[i] or "", words)))
                cols = list(zip(*made)) if made else [[], [], [], []]
                kinds = [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at, pa.int64())),
                     *[pa.array(list(c), k) for c, k in zip(cols, kinds)]], schema.names)

    return rows.mapInArrow(run, schema)


def train_forest(findings: DataFrame, most: int = 20_000, trees: int = 20, depth: int = 6,
                 seed: int = 42) -> RandomForestClassificationModel | None:
    """A random forest over labelled findings; None unless both labels occur.

    At most ``most`` findings of each label are used, those with the smallest feature hashes.
    """
    rows = findings.filter(F.col("label").isNotNull()).select("label", "features")
    parts = [rows.filter(F.col("label") == y).orderBy(F.xxhash64("features")).limit(most)
             for y in (0, 1)]
    sample = parts[0].unionByName(parts[1]).select(
        F.col("label").cast("double").alias("label"), array_to_vector("features").alias("x")).cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, seed=seed,
                                      featureSubsetStrategy="onethird").fit(sample)
    finally:
        sample.unpersist()


def judge(findings: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """``findings`` with ``score``, the forest's probability of a real secret.

    Certain credentials have a score of 1, whatever the forest says. Without a model only the rules speak: 1 for certain credentials, else 0.
    """
    if model is None:
        return findings.withColumn("score", F.coalesce("label", F.lit(0)).cast("double"))
    rows = findings.withColumn("x", array_to_vector("features"))
    chance = F.when(F.col("label") == 1, 1.0).otherwise(vector_to_array("probability")[1])
    return model.transform(rows).withColumn("score", chance) \
        .select(*findings.columns, "score")


def scan(docs: DataFrame, words_file: str, key: str = "doc_id", text: str = "text",
         path: str = "source", threshold: float = 0.5) -> DataFrame:
    """(key, start, length, score): the secrets found in ``docs``.

    Positions count characters from 0. Candidates are found once; the forest is trained on
    those that rules can label and judges all that aren't certain, so that strings which only look like
    secrets are dropped and unannounced ones are found.
    """
    found = written(docs.sparkSession, find_candidates(docs, words_file, key, text, path),
                    "secret-candidates")
    return judge(found, train_forest(found)).filter(F.col("score") >= threshold) \
        .select(F.col("key").alias(key), "start", "length", "score")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each of ``spans`` (start, length; they don't overlap) replaced by ``mark``."""
    last_first = F.reverse(F.array_sort(spans))
    return F.when(spans.isNull(), text).otherwise(F.aggregate(last_first, text, lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"]), F.lit(mark),
        F.substring(t, s["start"] + s["length"] + 1, F.length(t)))))
