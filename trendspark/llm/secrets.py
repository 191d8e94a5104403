"""Secret scan with a linear-chain conditional random field.

Words are tagged as secret begin, inside or outside.  A tag's score depends on
the word's shape, its two neighbours and the text as a whole; tags of neighbouring words
depend on each other, and whole texts are decoded by Viterbi.  The model is
trained here on windows of a bounded sample of documents, labelled by three plain patterns;
it then also finds secrets that follow none of them.  Matches of the
patterns are always reported.

Defined cases: a missing or empty text has no spans; a sample without secrets leaves
only the patterns; repeated rows are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.words import Numbering, map_batches, text_bytes

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
WORD = re.compile(r"[^ \t-\r]+")
KINDS = ("assign", "access", "hex", "tagged")
EDGES = "\"'`.,;:=()[]{}<>|#$%&*!?"

FEATURES = 2048
WINDOW = 24
BEGIN, INSIDE, OUTSIDE = range(3)
_CLASS = bytes(ord("d") if 48 <= b < 58 else ord("u") if 65 <= b < 91 else ord("l") if 97 <= b < 123 or b > 127 else ord("o")
               for b in range(256))


def patterns(text: str) -> list[tuple[int, int, int, int]]:
    """Matches as (start, kind, end, start of the secret itself)."""
    low, found = text.lower(), []
    if any(k in low for k in ("passw", "secret", "token", "key")):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)])


def shape(word: bytes) -> tuple[int, ...]:
    """Feature numbers of one word: length, character classes, their changes, and short words themselves."""
    kinds, n = word.translate(_CLASS), len(word)
    digits, upper, lower = kinds.count(b"d"), kinds.count(b"u"), kinds.count(b"l")
    changes = kinds.count(b"dl") + kinds.count(b"ld") + kinds.count(b"du") + kinds.count(b"ud") + kinds.count(b"lu")
    mix = (digits > 0) + 2 * (upper > 0) + 4 * (lower > 0) + 8 * (n > digits + upper + lower)
    return (min(n // 4, 15), 16 + mix, 32 + min(changes, 15), 48 + min(digits // 2, 15),
            64 + 16 * min(n // 8, 3) + min(changes // 2, 15),
            128 + hash_short(word.lower()) % (FEATURES - 128) if n <= 12 else 127)


def hash_short(word: bytes) -> int:
    return int.from_bytes(word.strip(b"\"'.,;:()"), "little") % 1_000_003


def texture(text: bytes) -> int:
    """A text's share of digits and of symbols, as one of 16 classes."""
    kinds, n = text.translate(_CLASS), max(len(text), 1)
    return min(int(40 * kinds.count(b"d") / n), 3) * 4 + min(int(10 * kinds.count(b"o") / n), 3)


class Model:
    """Weights of a word, its left and right neighbour, the text's texture, and tag changes."""

    def __init__(self) -> None:
        self.words = np.zeros((3, FEATURES, 3))
        self.texts = np.zeros((16, 3))
        self.steps = np.zeros((3, 3))

    def scores(self, shapes: np.ndarray, ids: np.ndarray, starts: np.ndarray, textures: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tag scores of all words of some texts that follow each other."""
        own, left, right = (sum(w[shapes[:, k]] for k in range(shapes.shape[1])).astype(np.float32) for w in self.words)
        out = own[ids] + np.repeat(self.texts[textures].astype(np.float32), sizes, axis=0)
        inner = np.ones(len(ids), bool)
        inner[starts[sizes > 0]] = False
        after = np.flatnonzero(inner)
        out[after] += left[ids[after - 1]]
        out[after - 1] += right[ids[after]]
        return out


def viterbi(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Best tags of all texts, decoded side by side from their first words on."""
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    starts, sizes = starts[order], sizes[order]
    back, tags = np.zeros((len(scores), 3), np.int8), np.empty(len(scores), np.int8)
    if not len(order):
        return tags
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    best = scores[starts].copy()
    for t in range(1, sizes[0]):
        n = active[t]
        ways = best[:n, :, None] + steps
        at = starts[:n] + t
        back[at] = ways.argmax(1)
        best[:n] = ways.max(1) + scores[at]
    tag = best.argmax(1)
    for t in range(sizes[0] - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        tags[at] = tag[:n]
        if t:
            tag[:n] = back[at, tag[:n]]
    return tags


def examples(docs: DataFrame, sample: int) -> list:
    """Windows of words with their tags: around every pattern match, and one plain window for some texts."""
    every = max(1, docs.count() // sample)

    def cut(batch):
        rows = []
        for text in batch["text"].to_pylist():
            plain = text.decode()
            spans = [m.span() for m in WORD.finditer(plain)]
            tags = np.full(len(spans), OUTSIDE)
            begins = np.array([a for a, _ in spans])
            secrets = []
            for _, _, end, start in patterns(plain):
                first, last = np.searchsorted(begins, start, side="right") - 1, np.searchsorted(begins, end)
                tags[first:last] = INSIDE
                tags[first] = BEGIN
                secrets.append(first)
            for middle in secrets or [len(text) * 7919 % max(len(spans), 1)]:
                a = max(0, middle - WINDOW // 2)
                rows.append(([plain[x:y] for x, y in spans[a : a + WINDOW]], tags[a : a + WINDOW].tolist(), texture(text), bool(secrets)))
        return dict(zip(("words", "tags", "texture", "secret"), map(list, zip(*rows))))

    sampled = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    found = map_batches(sampled, cut, "words array<string>, tags array<int>, texture int, secret boolean")
    some = F.xxhash64("words")
    return (found.where("secret").orderBy(some).limit(1500)
            .unionAll(found.where("not secret").orderBy(some).limit(1500)).collect())


def train(windows: list, rounds: int = 60, decay: float = 1e-3) -> Model | None:
    """Maximum likelihood by gradient ascent, with forward and backward sums."""
    windows = [w for w in windows if w["words"]]
    if not any(w["secret"] for w in windows):
        return None
    n = len(windows)
    blank = (FEATURES - 1,) * 6  # beyond the end of a text
    shapes = np.array([[*map(shape, (x.encode() for x in w["words"])), *[blank] * (WINDOW - len(w["words"]))] for w in windows])
    truth = np.eye(3)[np.array([[*w["tags"], *[OUTSIDE] * (WINDOW - len(w["tags"]))] for w in windows])]
    textures = np.array([w["texture"] for w in windows])
    empty = np.full((n, 1, shapes.shape[2]), FEATURES - 1)
    roles = [shapes, np.concatenate([empty, shapes[:, :-1]], 1), np.concatenate([shapes[:, 1:], empty], 1)]
    model = Model()
    params = [model.words, model.texts, model.steps]
    seen = [np.zeros_like(p) for p in params]
    for _ in range(rounds):
        scores = sum(w[r].sum(2) for w, r in zip(model.words, roles)) + model.texts[textures][:, None]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, WINDOW):
            ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + model.steps, axis=1)
            u = WINDOW - 1 - t
            behind[:, u] = np.logaddexp.reduce(model.steps + (scores[:, u + 1] + behind[:, u + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        wrong = truth - np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + model.steps + (scores + behind)[:, 1:, None] - total[:, None, None, None])
        words = np.stack([np.stack([np.bincount(r.ravel(), np.repeat(wrong[..., k].ravel(), r.shape[2]), FEATURES)
                                    for k in range(3)], 1) for r in roles])
        texts = np.stack([np.bincount(textures, wrong[..., k].sum(1), 16) for k in range(3)], 1)
        steps = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]) - pairs.sum((0, 1))
        for p, g, s in zip(params, (words, texts, steps), seen):
            g = g - decay * n * p
            s += g * g
            p += 0.3 * g / np.sqrt(s + 1e-6)
    return model


def scan(docs: DataFrame, sample: int = 20_000) -> DataFrame:
    """Counts and places of all secrets; ``sample`` bounds the documents used for training."""
    texts = text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id"))
    model = train(examples(texts, sample))

    def tagged(texts: list[bytes]) -> dict[int, list[tuple[int, int]]]:
        """Code-point spans of tagged words by text."""
        number = Numbering()
        ids = [number(text.split()) for text in texts]
        sizes = np.array([len(x) for x in ids])
        starts = np.cumsum(sizes) - sizes
        if model is None or not sizes.sum():
            return {}
        shapes = np.array([shape(w) for w in number.table])
        scores = model.scores(shapes, np.concatenate(ids), starts, np.array([texture(t) for t in texts]), sizes)
        tags = viterbi(scores, starts, sizes, model.steps.astype(np.float32))
        found: dict[int, list[tuple[int, int]]] = {}
        hits = np.flatnonzero(tags != OUTSIDE)
        for at, i in zip(hits.tolist(), (np.searchsorted(starts, hits, side="right") - 1).tolist()):
            found.setdefault(i, []).append((at - starts[i], tags[at]))
        spans = {}
        for i, places in found.items():
            text = texts[i].decode()
            words, out, last = [m.span() for m in WORD.finditer(text)], [], None
            for place, tag in places:
                a, b = words[place]
                if tag == INSIDE and last == place - 1:
                    out[-1] = (out[-1][0], b)
                else:
                    out.append((a, b))
                last = place
            spans[i] = [(b - len(text[a:b].lstrip(EDGES)), a + len(text[a:b].rstrip(EDGES))) for a, b in out]
        return spans

    def find(batch):
        texts, rows = batch["text"].to_pylist(), []
        more = tagged(texts)
        for i, text in enumerate(texts):
            base = patterns(text.decode())
            named = [(a, k, b) for a, k, b, _ in base]
            new = [(a, 3, b) for a, b in more.get(i, ()) if a < b and all(b <= x or a >= y for x, _, y in named)]
            kinds = [k for _, k, _ in named]
            plain, full = (",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans) for spans in (named, sorted(named + new)))
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(plain.encode()).hexdigest(), full))
        return {"doc_id": batch["doc_id"]} | dict(zip(("n_assign", "n_access", "n_hex", "base_sha256", "spans"), map(list, zip(*rows))))

    return map_batches(texts, find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
