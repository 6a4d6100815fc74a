"""Finding credentials in documents: fixed patterns, and a character network for what they miss."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.workers import arrow_udf
from mrrkit.plans.lineage import materialize

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "learned")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
#: Holds every access key and hexadecimal value that is long enough, and the candidates of the network.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Ordinary words, examples of what is no secret.
_WORD = re.compile(r"[^\W\d_]{8,}")

#: Characters that the network sees before a finding's start, and in all.
_BEFORE, _WINDOW = 24, 72
#: Characters from one window to the next, so that any value of up to 48 characters is whole in one of them.
_STEP = 24


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, by start and kind: code points, end exclusive."""
    text, spans = text or "", []
    low = text.encode().lower()
    if any(word in low for word in _KEYWORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in _RUN.finditer(text):
        for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
            spans += [(kind, run.start() + m.start(), run.start() + m.end()) for m in pattern.finditer(run[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str | None, found: list[tuple[str, int, int]]) -> list[tuple[int, int, int, str]]:
    """(label, start, end, window) of all that may be a secret, and of one ordinary word.

    The window of what is yet unknown holds the whole candidate with the text on both sides.

    The label is 1 if a fixed pattern confirms the candidate, 0 for the
    ordinary word, and -1 if nothing is known but that no pattern fits.
    Candidates are long runs with a digit and a letter, or what confirmed spans leave of them.
    """
    text, out, last = text or "", [], 0
    for kind, start, end in found:
        value = _ASSIGN.match(text, start).start(2) if kind == "assign" else start
        out.append((1, start, end, _window(text, value)))
    for run in _RUN.finditer(text):
        while last < len(found) and found[last][2] <= run.start():
            last += 1
        for low, high in _unconfirmed(run.span(), found, last):
            # What a pattern confirmed stays out of the window, or its neighbour would be judged by it.
            before = low if low > run.start() else 0
            after = high if high < run.end() else len(text)
            for part in _RUN.finditer(text, low, high):
                if any(map(str.isdigit, part[0])):
                    if any(map(str.isalpha, part[0])):
                        out.append((-1, *part.span(), _window(text, part.start(), part.end() + _BEFORE, before, after)))
                    else:
                        out.append((0, *part.span(), _window(text, part.start(), 0, before, after)))
    if word := _WORD.search(text, len(text) // 2):
        out.append((0, *word.span(), _window(text, word.start())))
    return out


def _unconfirmed(run: tuple[int, int], found: list[tuple[str, int, int]], first: int) -> Iterator[tuple[int, int]]:
    """The parts of a run that no span of ``found``, from number ``first`` on, covers."""
    at, end = run
    while first < len(found) and found[first][1] < end:
        if found[first][1] > at:
            yield at, found[first][1]
        at = max(at, found[first][2])
        first += 1
    if at < end:
        yield at, end


def _window(text: str, start: int, end: int = 0, low: int = 0, high: int | None = None) -> str:
    """The text around a value, as far as it lies between ``low`` and ``high``."""
    end = max(end, start + _WINDOW - _BEFORE)
    return text[max(low, start - _BEFORE) : start].rjust(_BEFORE) + text[start : end if high is None else min(end, high)]


_SCAN = "struct<base:array<struct<kind:string,start:long,end:long>>,candidates:array<struct<label:int,start:long,end:long,window:string>>>"


def _scan(text: str | Column) -> Column:
    """The pattern spans and the candidates of each whole text."""

    @arrow_udf(_SCAN)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = [("start", pa.int64()), ("end", pa.int64())]
        base = pa.list_(pa.struct([("kind", pa.string()), *span]))
        candidate = pa.list_(pa.struct([("label", pa.int32()), *span, ("window", pa.string())]))
        for texts in batches:
            found, maybe = [], []
            for text in texts:
                spans = pattern_spans(text.as_py())
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                maybe.append(
                    [{"label": n, "start": a, "end": b, "window": w} for n, a, b, w in candidates(text.as_py(), spans)]
                )
            yield pa.StructArray.from_arrays([pa.array(found, base), pa.array(maybe, candidate)], names=["base", "candidates"])

    return scan(text)


@dataclass
class SecretNetwork:
    """A one-layer character convolution with max pooling over a candidate and its context."""

    embed: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    out: np.ndarray
    bias: float
    #: Scale and shift that make the output a probability; the least probability reported as a secret.
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0
    width: int = field(default=5)

    @classmethod
    def fresh(cls, rng: np.random.Generator, dims: int = 8, n_filters: int = 24, width: int = 5) -> SecretNetwork:
        return cls(
            rng.normal(0, 0.3, (128, dims)),
            rng.normal(0, (width * dims) ** -0.5, (width * dims, n_filters)),
            np.zeros(n_filters),
            rng.normal(0, 0.2, n_filters),
            0.0,
            width=width,
        )

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The output for each row of character codes, and what the backward pass needs."""
        chars = self.embed[codes]
        places = codes.shape[1] - self.width + 1
        patches = np.concatenate([chars[:, i : i + places] for i in range(self.width)], axis=2)
        maps = patches @ self.filters + self.filter_bias
        best = maps.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(maps, best[:, None], 1)[:, 0], 0)
        return pooled @ self.out + self.bias, (patches, best, pooled)

    def probability(self, windows: list[str]) -> np.ndarray:
        parts = [self.forward(encode(windows[i : i + 1024]))[0] for i in range(0, len(windows), 1024)]
        return _sigmoid(np.concatenate(parts or [np.zeros(0)]) * self.scale + self.shift)

    def highest(self, texts: list[str]) -> np.ndarray:
        """The highest probability in each text among overlapping windows that cover it."""
        windows, firsts = [], []
        for text in texts:
            firsts.append(len(windows))
            last = max(0, len(text) - _WINDOW)
            windows += [text[i : i + _WINDOW] for i in [*range(0, last, _STEP), last]]
        return np.maximum.reduceat(self.probability(windows), firsts) if texts else np.zeros(0)

    def learn(self, codes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the logistic loss."""
        outputs, (patches, best, pooled) = self.forward(codes)
        error = (_sigmoid(outputs) - labels) / len(labels)
        back = np.outer(error, self.out) * (pooled > 0)
        chosen = np.take_along_axis(patches, best[:, :, None], 1)
        grad_patch = back[:, :, None] * self.filters.T[None]
        dims = self.embed.shape[1]
        grad_embed = np.zeros_like(self.embed)
        for i in range(self.width):
            at = np.take_along_axis(codes, best + i, 1)
            np.add.at(grad_embed, at, grad_patch[:, :, i * dims : (i + 1) * dims])
        self.out -= rate * (pooled.T @ error)
        self.bias -= rate * error.sum()
        self.filters -= rate * np.einsum("nf,nfp->pf", back, chosen)
        self.filter_bias -= rate * back.sum(axis=0)
        self.embed -= rate * grad_embed


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def encode(windows: list[str]) -> np.ndarray:
    """Character codes below 128 of windows of one length; all characters beyond ASCII are 127."""
    text = "".join(w.ljust(_WINDOW)[:_WINDOW] for w in windows)
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 127).astype(np.int64).reshape(-1, _WINDOW)


def _within_runs(codes: np.ndarray, plain: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The values of ``codes`` as windows show them inside a long run: up to 23 characters later, behind ordinary words."""
    at = np.arange(_WINDOW)[None]
    start = _BEFORE + rng.integers(0, _STEP, len(codes))[:, None]
    words = np.roll(plain[rng.integers(0, len(plain), len(codes))], -_BEFORE, axis=1)
    return np.where(at < start, _joined(words, rng), np.take_along_axis(codes, np.maximum(at - start + _BEFORE, 0), 1))


#: The characters that keys are written in, besides hexadecimal digits.
_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits + "+/",
)


def _rewritten(codes: np.ndarray, plain: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``codes`` with other values: 16 to 48 random characters of one alphabet each, with ordinary text behind them."""
    letters = np.array([np.resize([ord(c) for c in alphabet], 64) for alphabet in _ALPHABETS])
    own = letters[rng.integers(0, len(letters), len(codes))]
    drawn = np.take_along_axis(own, rng.integers(0, 64, codes.shape), 1)
    at = np.arange(_WINDOW)[None]
    end = _BEFORE + rng.integers(16, 49, len(codes))[:, None]
    behind = plain[rng.integers(0, len(plain), len(codes))]
    behind = np.where(at == end, rng.choice([32, 34, 47, 10], len(codes))[:, None], behind)
    return np.where(at < _BEFORE, codes, np.where(at < end, drawn, behind))


def _joined(codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Ordinary text as paths and names write it: a separator for every space."""
    return np.where(codes == 32, rng.choice([45, 47, 61, 95], len(codes))[:, None], codes)


def train_secret_network(
    windows: list[str], labels: np.ndarray, min_recall: float = 0.98, epochs: int = 12, seed: int = 0
) -> SecretNetwork:
    """Train on labelled findings (1 a secret, 0 none), each a window of text around its value's start.

    Every fifth finding is held back. What is to be judged has no keyword before it and may lie inside
    a longer run, so these are judged with the context before the value blanked, and behind ordinary
    words. Findings are mostly hexadecimal, so each is judged again with a random value in another alphabet.
    A logistic fit turns the outputs into probabilities, and the threshold is the highest that
    still finds ``min_recall`` of all these secrets. Training examples are changed alike.
    With one label only, the network reports nothing.
    """
    rng = np.random.default_rng(seed)
    network = SecretNetwork.fresh(rng)
    held = np.arange(len(labels)) % 5 == 4
    if len(set(labels[~held])) < 2 or len(set(labels[held])) < 2:
        return network
    codes = encode(windows)
    own, kinds = codes[~held], labels[~held].astype(float)
    sides = [np.flatnonzero(kinds == k) for k in (1, 0)]
    for epoch in range(epochs):
        for _ in range(-(-len(own) // 64)):
            rows = np.concatenate([rng.choice(side, 32) for side in sides])
            batch = own[rows].copy()
            batch[:16] = _rewritten(batch[:16], own[sides[1]], rng)
            batch[48:] = _joined(batch[48:], rng)
            way = rng.integers(0, 3, len(rows))
            batch[way == 1, :_BEFORE] = 32
            batch[way == 2] = _within_runs(batch[way == 2], own[sides[1]], rng)
            network.learn(batch, kinds[rows], 0.5 * (1 - epoch / epochs))
    judged, plain = codes[held], codes[held & (labels == 0)]
    rewritten = np.where(labels[held][:, None] == 1, _rewritten(judged, plain, rng), judged)
    ways = []
    for values in (judged, rewritten):
        alone = values.copy()
        alone[:, :_BEFORE] = 32
        ways += [alone, _within_runs(values, plain, rng)]
    outputs, truth = network.forward(np.concatenate(ways))[0], np.tile(labels[held].astype(float), len(ways))
    for _ in range(500):
        error = _sigmoid(outputs * network.scale + network.shift) - truth
        network.scale -= 0.1 * float((error * outputs).mean())
        network.shift -= 0.1 * float(error.mean())
    secrets = np.sort(_sigmoid(outputs * network.scale + network.shift)[truth == 1])
    network.threshold = float(secrets[int((1 - min_recall) * len(secrets))])
    return network


def find_secrets(docs: DataFrame, max_findings: int = 6000, min_recall: float = 0.98) -> DataFrame:
    """Secrets in every whole text: one row per row of ``docs``, with ``doc_id``, ``base`` and ``spans``.

    ``base`` holds what the fixed patterns find: assignments to words like
    ``password``, access key ids, and long hexadecimal values. ``spans`` adds what
    a character network recognises among all other long runs of letters and digits.
    Both are arrays of (kind, start, end) in code points, end exclusive, by
    start and then kind. Null and empty texts have no spans, and an empty table gives an empty result.

    The network is trained here, on at most ``max_findings`` findings of each label, chosen by a
    hash: those that the patterns confirm against numbers and ordinary words.
    """
    scanned = materialize(docs.select("doc_id", _scan("text").alias("s")).select("doc_id", "s.*"), "secrets")
    network = _train(scanned, max_findings, min_recall)

    @arrow_udf("array<boolean>")
    def secret(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for windows in batches:
            flat = network.highest(windows.flatten().to_pylist()) >= network.threshold
            ends = np.concatenate([[0], np.cumsum(windows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))

    unknown = F.filter("candidates", lambda c: c.label == -1)
    marked = scanned.withColumn("unknown", unknown)
    marked = marked.withColumn("secret", secret(F.transform("unknown", lambda c: c.window)))
    learned = F.expr(
        "transform(filter(arrays_zip(unknown, secret), x -> x.secret), "
        "x -> named_struct('kind', 'learned', 'start', x.unknown.start, 'end', x.unknown.end))"
    )
    rank = "CASE {0}.kind WHEN 'assign' THEN 0 WHEN 'access' THEN 1 WHEN 'hex' THEN 2 ELSE 3 END"
    keyed = "transform(concat(base, learned), x -> struct(x.start AS start, {0} AS rank, x.kind AS kind, x.end AS end))"
    spans = F.expr(
        f"transform(array_sort({keyed.format(rank.format('x'))}), x -> named_struct('kind', x.kind, 'start', x.start, 'end', x.end))"
    )
    return marked.withColumn("learned", learned).select("doc_id", "base", spans.alias("spans"))


def _train(scanned: DataFrame, max_findings: int, min_recall: float) -> SecretNetwork:
    findings = scanned.select(F.explode("candidates").alias("c")).select("c.label", "c.window").filter("label >= 0")
    findings = findings.distinct().withColumn("key", F.xxhash64("window"))
    parts = [findings.filter(f"label = {n}").orderBy("key", "window").limit(max_findings).toArrow() for n in (0, 1)]
    table = pa.concat_tables(parts).sort_by([("key", "ascending"), ("label", "ascending")])
    return train_secret_network(table["window"].to_pylist(), table["label"].to_numpy(), min_recall)


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", max_findings: int = 6000, min_recall: float = 0.98
) -> DataFrame:
    """``docs`` with every secret that :func:`find_secrets` would report replaced by ``mask``; no row is lost."""
    scanned = materialize(docs.select(_scan("text").getField("candidates").alias("candidates")), "secrets")
    network = _train(scanned, max_findings, min_recall)

    @arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_mask(text, secret_spans(text, network), mask) for text in texts.to_pylist()], pa.string())

    return docs.withColumn("text", masked("text"))


def secret_spans(text: str | None, network: SecretNetwork) -> list[tuple[int, int]]:
    """Start and end of what the patterns and the network find in a text, in order."""
    base = pattern_spans(text)
    unknown = [c for c in candidates(text, base) if c[0] == -1]
    likely = network.highest([c[3] for c in unknown]) >= network.threshold if unknown else ()
    return sorted([s[1:] for s in base] + [c[1:3] for c, yes in zip(unknown, likely, strict=True) if yes])


def _mask(text: str | None, spans: list[tuple[int, int]], mask: str) -> str | None:
    if text is None:
        return None
    kept, at = [], 0
    for start, end in spans:
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])
