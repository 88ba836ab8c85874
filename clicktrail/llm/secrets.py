"""Secrets in texts: fixed patterns, and a character network for what they miss.

The patterns find assignments, access keys and long hexadecimal strings.  Every
other long token is a candidate, which a small convolutional network reads
character by character together with its surroundings.  The network learns from
the findings of the patterns against the other candidates.  Its scores are
calibrated on findings it has not seen, and the threshold is the highest that
still finds the wanted share of those.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.store import saved, schema_with

KINDS = ("assign", "access", "hex", "model")
# Kind, pattern, group that has a least length, and that length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
KEYWORD = re.compile(r"passw|secret|token|api_?key", re.A | re.I)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

# Characters read before and after the start and end of a candidate.
AROUND = 24
INSIDE = 24
WIDTH = 2 * (AROUND + INSIDE)
CODES = 128

# Windows that one task learns from in a pass, and passes over all of them.
GROUP = 20_000
PASSES = 12
FILTERS = 24
SPAN = 5
RECALL = 0.99


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all pattern matches, by start and then kind."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not KEYWORD.search(text):
            continue
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, base: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long tokens with a digit that no pattern has found."""
    spans = (m.span() for m in CANDIDATE.finditer(text) if any("0" <= c <= "9" for c in m.group()))
    return [(a, b) for a, b in spans if not any(a < end and start < b for start, end, _ in base)]


def window(text: str, start: int, end: int) -> bytes:
    """Codes of a candidate's first and last characters with what surrounds them.

    Characters inside the candidate have codes of their own.
    """
    codes = bytearray()
    for begin, stop in ((start - AROUND, start + INSIDE), (end - INSIDE, end + AROUND)):
        for i in range(begin, stop):
            code = min(ord(text[i]), 127) if 0 <= i < len(text) else 0
            codes.append(code + CODES if start <= i < end else code)
    return bytes(codes)


@dataclass
class Network:
    """One convolution over characters, its largest values, and a logistic output."""

    filters: np.ndarray  # (SPAN, 2 * CODES, FILTERS)
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    threshold: float = 1.0

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest value of each filter, and where it is."""
        size = WIDTH - SPAN + 1
        total = sum(self.filters[k][windows[:, k : k + size]] for k in range(SPAN)) + self.bias
        return np.maximum(total.max(1), 0), total.argmax(1)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.read(windows[i : i + 500])[0] @ self.output for i in range(0, len(windows), 500)]
        return np.concatenate([np.zeros(0), *parts]) + self.offset

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(windows), -30, 30)))


def first_state(seed: int = 5) -> np.ndarray:
    """Random filters to start from, and the sums of squared slopes so far, as one vector."""
    rng = np.random.default_rng(seed)
    sizes = SPAN * 2 * CODES * FILTERS, FILTERS
    return np.concatenate((rng.normal(0, 0.1, sizes[0]), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), [0.0], np.full(sizes[0] + 2 * FILTERS, 1e-6)))


def _parts(state: np.ndarray) -> list[np.ndarray]:
    """Filters, bias, output, offset and three sums of squares, as views of ``state``."""
    size = SPAN * 2 * CODES * FILTERS
    parts = np.split(state, np.cumsum([size, FILTERS, FILTERS, 1, size, FILTERS]))
    return [x.reshape(SPAN, 2 * CODES, FILTERS) if len(x) == size else x for x in parts]


def learn(state: np.ndarray, windows: np.ndarray, truth: np.ndarray, seed: int) -> np.ndarray:
    """The state after one pass over all windows in random order."""
    state = state.copy()
    filters, bias, output, offset, *squares = _parts(state)
    order = np.random.default_rng(seed).permutation(len(truth))
    for start in range(0, len(order), 64):
        part = order[start : start + 64]
        peak, at = Network(filters, bias, output).read(windows[part])
        error = truth[part] - 1 / (1 + np.exp(-np.clip(peak @ output + offset, -30, 30)))
        back = error[:, None] * output * (peak > 0) / len(part)
        slopes = [np.zeros_like(filters), back.sum(0), error @ peak / len(part)]
        for k in range(SPAN):
            np.add.at(slopes[0][k], (np.take_along_axis(windows[part], at + k, 1), np.arange(FILTERS)), back)
        for value, slope, square in zip((filters, bias, output), slopes, squares):
            square += slope**2
            value += 0.05 * slope / np.sqrt(square)
        offset += 0.05 * error.mean()
    return state


def network_of(state: np.ndarray) -> Network:
    filters, bias, output, offset, *_ = _parts(state)
    return Network(filters, bias, output, float(offset[0]))


def calibrate(net: Network, scores: np.ndarray, real: np.ndarray, counts: np.ndarray) -> Network:
    """Set slope and threshold by windows the network has not learned from, ``counts`` of each score."""
    if len(scores):
        for _ in range(200):
            wrong = real - 1 / (1 + np.exp(-np.clip(net.slope * scores, -30, 30)))
            net.slope += 0.05 * float(np.average(wrong * scores, weights=counts))
    chance, counts = (1 / (1 + np.exp(-np.clip(net.slope * scores, -30, 30))))[real == 1], counts[real == 1]
    if len(chance):
        order = np.argsort(chance)
        missed = np.searchsorted(np.cumsum(counts[order]), int((1 - RECALL) * counts.sum()), side="right")
        net.threshold = max(0.5, float(chance[order][missed]))
    return net


def train(windows: np.ndarray, truth: np.ndarray, seed: int = 5) -> Network:
    """Fit on four fifths of the windows; calibrate and set the threshold on the rest."""
    order = np.random.default_rng(seed).permutation(len(truth))
    known, check = order[len(order) // 5 :], order[: len(order) // 5]
    state = first_state(seed)
    for turn in range(PASSES):
        state = learn(state, windows[known], truth[known], turn)
    net = network_of(state)
    return calibrate(net, net.logits(windows[check]), truth[check], np.ones(len(check)))


def fit(docs: DataFrame) -> Network | None:
    """Train on all different findings and other candidates of ``docs``.

    In each pass, every group of about ``GROUP`` windows goes on from the mean of
    what the groups learned in the pass before.  A fifth of the windows is kept
    apart to calibrate the network and set its threshold.
    """

    def collect(frames):
        for frame in frames:
            rows = []
            for text in frame.text:
                base = base_spans(text) if text else []
                if text:
                    rows += [(1, window(text, a, b)) for a, b, _ in base]
                    rows += [(0, window(text, a, b)) for a, b in candidates(text, base)]
            yield pd.DataFrame(rows, columns=["found", "codes"])

    draw = F.pmod(F.xxhash64("codes"), F.lit(5 * 1_000_003))
    seen = saved(docs.select("text").mapInPandas(collect, "found int, codes binary").distinct().withColumn("draw", draw), "secret-candidates")
    known, held = seen.where("draw % 5 > 0"), seen.where("draw % 5 = 0")
    sizes = [r.n for r in known.groupBy("found").agg(F.count(F.lit(1)).alias("n")).collect()]
    if len(sizes) < 2:
        return None
    known = known.withColumn("part", F.floor(F.col("draw") / 5) % (-(-sum(sizes) // GROUP)))
    state, context = first_state(), docs.sparkSession.sparkContext
    for turn in range(PASSES):
        shared = context.broadcast(state)

        def one_pass(frame):
            frame = frame.sort_values(["codes", "found"])
            values = learn(shared.value, _windows(frame.codes), frame.found.to_numpy(float), turn)
            return pd.DataFrame({"place": np.arange(len(values)), "value": values})

        means = known.groupBy("part").applyInPandas(one_pass, "place int, value double").groupBy("place").agg(F.avg("value").alias("value")).toArrow()
        state = np.empty_like(state)
        # Sums in another order end in other digits.
        state[means.column("place").to_numpy()] = np.round(means.column("value").to_numpy(), 12)
    net = network_of(state)
    trained = context.broadcast(net)

    def score(frames):
        for frame in frames:
            yield pd.DataFrame({"found": frame.found, "score": np.floor(trained.value.logits(_windows(frame.codes)) * 100).astype(int)})

    # Hundredths of a score, so there are few different ones.
    scores = held.mapInPandas(score, "found int, score int").groupBy("found", "score").agg(F.count(F.lit(1)).alias("n")).orderBy("found", "score").toPandas()
    return calibrate(net, scores.score.to_numpy(float) / 100, scores.found.to_numpy(float), scores.n.to_numpy(float))


def _windows(codes: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.uint8).reshape(-1, WIDTH)


def find_secrets(docs: DataFrame, network: Network | None) -> DataFrame:
    """All columns of ``docs`` with ``secrets``: ``(start, end, kind)`` of every span.

    Positions count code points, the end is exclusive, and spans are ordered by
    start and then kind.  Pattern matches may overlap; spans of kind ``model``
    overlap no match.  NULL and empty texts have none.  Without a network only
    the patterns count.  A column named ``secrets`` is replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c != "secrets"])
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def find(frames):
        for frame in frames:
            spans, open_spans = [], []
            for i, text in enumerate(frame.text):
                spans.append(base_spans(text) if text else [])
                open_spans += [(i, a, b, window(text, a, b)) for a, b in candidates(text, spans[i])] if text and shared.value else []
            if open_spans:
                chance = shared.value.probability(np.array([list(s[3]) for s in open_spans], np.uint8))
                for (i, a, b, _), p in zip(open_spans, chance):
                    if p >= shared.value.threshold:
                        spans[i].append((a, b, "model"))
            yield frame.assign(secrets=[[dict(zip(("start", "end", "kind"), s)) for s in sorted(own, key=lambda s: (s[0], KINDS.index(s[2])))] for own in spans])

    return docs.mapInPandas(find, schema_with(docs, "secrets array<struct<start:int,end:int,kind:string>>"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in ``text`` by ``mask``; overlapping spans count as one."""
    # Each step keeps the masked text so far and how far the original is done.
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("done"))

    def step(state, span):
        fresh = F.substring(F.col("text"), state["done"] + 1, F.greatest(F.lit(0), span["start"] - state["done"]))
        marked = F.when(span["start"] >= state["done"], F.lit(mask)).otherwise("")
        return F.struct(F.concat(state["out"], fresh, marked).alias("out"), F.greatest(state["done"], span["end"]).alias("done"))

    masked = F.aggregate("secrets", begin, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["done"] + 1, F.length("text"))))
    return docs.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")
