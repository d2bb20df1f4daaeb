"""Toxicity scores from a learned lexicon, misspelled terms included.

Words and word beginnings that mark toxic documents are learned first.  Every
word of a text then runs through an automaton that accepts what lies within a
few edits of a term.  Terms that are quoted or reported are counted apart from
terms used as abuse, and a small logistic model turns the counts into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.shared import read_documents, staged

TOXIC = 0.5
# Labelled rows that the lexicon and the weights are learned from, half each, chosen by hash of their id.
FIT_ROWS = 40_000
# A term's share of clean documents is at most this part of its share of toxic ones.  Chance alone
# would make one such term among all words of the vocabulary with this probability.
MAX_CLEAN_RATIO, CHANCE = 0.25, 0.05
SHORTEST_TERM, MAX_TERMS, GOES_ON = 4, 20_000, 0.75
# Letters a term needs for each edit; a word beginning counts as two letters shorter.
LETTERS_PER_EDIT = 5
MAX_STATES = 200_000

WORD = re.compile(r"[^\W_]+")
CONTEXT = 60
OPENING, CLOSING = "\"“„«‹‘", "\"”“»›’"
REPORTING = re.compile(
    r"\b(said|says|called|calls|wrote|quot\w*|the words?|insults?|slurs?|sagte|nannte|schrieb|wort|zitat\w*"
    r"|dijo|llamó|escribió|palabra|cita|a dit|appelé|a écrit|mot|citation)\b")
ADDRESSING = re.compile(r"\b(you|your|you're|du|dich|dein\w*|ihr|tú|eres|tu|tus|toi|vous|votre)\b")

FEATURES = ["abusive", "misspelled", "quoted"]
# Weights before any row is seen, the intercept last: a quoted term says little.
EXPECTED_WEIGHTS = np.array([4.0, 2.0, 0.3, -3.0])


class TermAutomaton:
    """Finds the terms within a few edits of a word.

    ``terms`` maps a term to whether it is a whole word; others are beginnings
    of words.  A state holds the places in the trie of terms that the letters
    read so far can lead to, with the edits spent.  States and their transitions
    are made when first needed, so most words cost one lookup per letter and
    leave after the few letters that no term begins with.
    """

    def __init__(self, terms: dict[str, bool]):
        self.next_nodes: list[dict[str, int]] = [{}]
        self.most_edits, self.ends = [0], {}
        for term, whole in terms.items():
            edits = max(0, len(term) - (0 if whole else 2)) // LETTERS_PER_EDIT
            node = 0
            self.most_edits[0] = max(self.most_edits[0], edits)
            for letter in term:
                if letter not in self.next_nodes[node]:
                    self.next_nodes[node][letter] = len(self.next_nodes)
                    self.next_nodes.append({})
                    self.most_edits.append(0)
                node = self.next_nodes[node][letter]
                self.most_edits[node] = max(self.most_edits[node], edits)
            self.ends[node] = (term, whole, edits)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.places, self.moves, self.found_here, self.found_at_end = [], [], [], []
        self._state({0: 0})

    def _state(self, places: dict[int, int]) -> int:
        """The number of the state with these places (node to edits), or -1 if there are none."""
        todo = list(places)
        while todo:  # letters of a term may be missing from the word
            node = todo.pop()
            for child in self.next_nodes[node].values():
                self._reach(places, child, places[node] + 1, todo)
        if not places:
            return -1
        key = frozenset(places.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.places)
            self.places.append(places)
            self.moves.append({})
            accepted = [(edits, *self.ends[node][:2]) for node, edits in places.items()
                        if node in self.ends and edits <= self.ends[node][2]]
            self.found_here.append(min((a[:2] for a in accepted if not a[2]), default=None))
            self.found_at_end.append(min((a[:2] for a in accepted), default=None))
        return self.numbers[key]

    def _reach(self, places: dict[int, int], node: int, edits: int, todo: list | None = None) -> None:
        if edits <= self.most_edits[node] and edits < places.get(node, edits + 1):
            places[node] = edits
            if todo is not None:
                todo.append(node)

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.places[state].items():
            self._reach(reached, node, edits + 1)
            for wanted, child in self.next_nodes[node].items():
                self._reach(reached, child, edits + (wanted != letter))
        to = self.moves[state][letter] = self._state(reached)
        return to

    def find(self, word: str) -> tuple[int, str] | None:
        """(edits, term) of the closest term, or None."""
        if len(self.places) > MAX_STATES:
            self._forget()
        state, best = 0, None
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return best
            if (found := self.found_here[state]) and (best is None or found < best):
                best = found
        found = self.found_at_end[state]
        return found if best is None or found and found < best else best


def is_quotation(text: str, start: int, end: int) -> bool:
    """Whether the words around a term quote or report it rather than use it.

    Quotation marks around it and reporting words speak for a quotation, words
    that address someone outside the marks against it.
    """
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    opened = max(before.rfind(c) for c in OPENING)
    closed = min((k for c in CLOSING if (k := after.find(c)) >= 0), default=-1)
    marked = opened >= 0 and closed >= 0 and not (before[opened + 1:opened + 2] or "x").isspace()
    around = before[:opened] + " " + after[closed + 1:] if marked else before + " " + after
    score = 2 * marked + bool(REPORTING.search(around)) - bool(ADDRESSING.search(around))
    return score >= 1


def count_terms(text: str, terms: TermAutomaton, usual: set[str]) -> tuple[list[int], set[str]]:
    """Abusive, misspelled and quoted terms of a whole text, and which terms they were.

    ``usual`` holds ordinary words that only look like misspelled terms.
    """
    text = text.lower()
    counts, found = [0, 0, 0], set()
    for word in WORD.finditer(text):
        if (hit := terms.find(word.group())) and not (hit[0] and word.group() in usual):
            quoted = is_quotation(text, *word.span())
            counts[2 if quoted else int(hit[0] > 0)] += 1
            found.add(hit[1])
    return counts, found


def with_term_counts(docs: DataFrame, keep: list[str], terms: dict[str, bool], usual: set[str]) -> DataFrame:
    """``keep``, the three counts of every document and the distinct terms it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms)
        for batch in batches:
            rows = [count_terms(t.as_py() or "", automaton, usual) for t in batch["text"]]
            counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(FEATURES))
            found = pa.array([sorted(r[1]) for r in rows], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *map(pa.array, counts.T), found],
                                             names=[*keep, *FEATURES, "terms"])

    narrow = docs.select(*keep, "text")
    schema = [f"`{c}` {t}" for c, t in narrow.dtypes if c != "text"] + [f"{c} long" for c in FEATURES]
    return narrow.mapInArrow(run, ", ".join([*schema, "terms array<string>"]))


def choose_terms(beginnings: dict[str, int]) -> dict[str, bool]:
    """Terms from the beginnings of words that mark toxic text, with their counts.

    A whole word ends in a space.  The shortest beginnings are taken, then
    lengthened as long as most of their words go on with the same letter, so that
    a term keeps its length when some of its uses are misspelled.
    """
    following: dict[str, list[str]] = {}
    for b in beginnings:
        following.setdefault(b[:-1], []).append(b)
    terms = {}
    for b in beginnings:
        if b[:-1] in beginnings:
            continue
        while longer := [x for x in following.get(b, ()) if beginnings[x] >= GOES_ON * beginnings[b]]:
            b = longer[0]
        terms[b.strip()] = b.endswith(" ")
    return terms


def words_by_own_use(labelled: DataFrame) -> DataFrame:
    """``word`` and the number of toxic and clean documents that use it in words of their own.

    A word between the same two neighbours as in another document counts for one
    of them only.  Copies of a text would otherwise make all of its words look
    like marks of its label.
    """
    split = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    uses = labelled.select("doc_id", "toxic", split.alias("w")).select("doc_id", "toxic", F.explode(F.transform(
        "w", lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("between"))
    )).alias("use")).filter(F.length("use.word") >= SHORTEST_TERM)
    return (uses.groupBy("use").agg(F.min(F.struct("doc_id", "toxic")).alias("first"))
            .groupBy("use.word", "first").agg(F.lit(1)).groupBy("word")
            .agg(F.count_if("first.toxic").alias("toxic"), F.count_if(~F.col("first.toxic")).alias("clean")))


def learn_terms(labelled: DataFrame) -> tuple[dict[str, bool], set[str]]:
    """Terms, and ordinary words within their reach, from ``doc_id``, ``text`` and boolean ``toxic``."""
    n = labelled.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    if not n["toxic"] or not n["clean"]:
        return {}, set()
    words = staged(words_by_own_use(labelled), "word-counts")

    n_words, toxic_share = words.count(), n["toxic"] / (n["toxic"] + n["clean"])

    def marks_toxic(toxic: Column, clean: Column) -> Column:
        """Rarer in clean documents, and by more than the likelihood ratio allows for chance."""
        ratio = (toxic * F.log(toxic / (toxic + clean) / toxic_share)
                 + F.when(clean > 0, clean * F.log(clean / (toxic + clean) / (1 - toxic_share))).otherwise(0))
        return ((clean / n["clean"] <= MAX_CLEAN_RATIO * toxic / n["toxic"])
                & (ratio >= math.log(max(1, n_words) / CHANCE)))

    word = F.concat("word", F.lit(" "))
    marking = (words.withColumn("n", F.explode(F.sequence(F.lit(SHORTEST_TERM), F.length(word))))
               .groupBy(F.substring(word, F.lit(1), F.col("n")).alias("beginning"))
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .filter((F.col("toxic") > 0) & marks_toxic(F.col("toxic"), F.col("clean")))
               .orderBy(F.desc("toxic"), "beginning").limit(MAX_TERMS))
    terms = choose_terms({r["beginning"]: r["toxic"] for r in marking.collect()})

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms)
        for batch in batches:
            hits = (automaton.find(w) for w in batch["word"].to_pylist())
            yield batch.filter(pa.array([bool(h and h[0]) for h in hits], pa.bool_()))

    usual = (words.filter((F.col("clean") > 1) & (F.col("clean") / n["clean"] > F.col("toxic") / n["toxic"]))
             .select("word").mapInArrow(near, "word string"))
    return terms, {r["word"] for r in usual.collect()}


def features(counts: np.ndarray) -> np.ndarray:
    return np.hstack([np.log1p(counts), np.ones((len(counts), 1))])


def fit_weights(counts: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic weights by Newton's method, drawn towards the expected ones."""
    x, w = features(counts), EXPECTED_WEIGHTS.copy()
    for _ in range(steps):
        p = 0.5 * (1 + np.tanh(0.5 * x @ w))
        slope = x.T @ (toxic - p) - (w - EXPECTED_WEIGHTS)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted``, the three counts and the terms found.

    Documents whose ``crc32(doc_id) mod 5`` is 0 are held out and never learned
    from.  About ``fit_rows`` labelled rows are learned from; a document is toxic
    if any of its labels says so, and rows without a toxicity label teach
    nothing.  Null and empty texts have no terms; a null id is scored but never
    learned from; without toxic or without clean examples no term is known and
    all scores are low; repeated rows are scored one by one.  Words of scripts
    written without spaces are matched by their beginning only.  Other columns
    are ignored.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    marks = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg((F.max("toxic") == 1).alias("toxic")).filter(~held_out))
    place = F.pmod(F.xxhash64(F.lit(12), "doc_id"), F.lit(1 << 40))
    share = min(1.0, fit_rows / max(1, marks.count()))
    chosen = staged(docs.select("doc_id", "text")
                    .join(marks.filter(place < int((1 << 40) * share)), "doc_id"), "labelled-texts")
    half = F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(2))
    terms, usual = learn_terms(chosen.filter(half == 0))
    examples = with_term_counts(chosen.filter(half == 1), ["toxic"], terms, usual).select("toxic", *FEATURES)
    rows = np.array(examples.collect(), np.float64).reshape(-1, 1 + len(FEATURES))
    weights = fit_weights(rows[:, 1:], rows[:, 0]).tolist()

    z = sum((F.log1p(c) * w for c, w in zip(FEATURES, weights)), F.lit(weights[-1]))
    return (with_term_counts(docs, ["doc_id"], terms, usual)
            .withColumn("held_out", held_out).withColumn("score", 1 / (1 + F.exp(-z)))
            .select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"),
                    *FEATURES, "terms"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a lexicon and weights learned from the labels."""
    return score_toxicity(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
