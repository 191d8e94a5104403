"""Token ids of whole texts with vocabulary files of the ``tokenizers`` library.

Both kinds of vocabulary treat each word on its own, together with the space before it.  A
batch of texts is cut at spaces, and Arrow numbers its distinct words.  Each worker remembers the ids of the words
it met lately, in Arrow arrays that are searched a batch at a time and take far less memory than Python objects.  Other
words are cut where no token crosses: the library encodes all new runs of letters together, and what follows them apart.
Special tokens inside a text keep the library's default: each is one id.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: White space beyond ASCII; texts that hold it are encoded whole.
WIDE_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Texts that cannot be cut at single spaces: other white space before a space, at the end or beyond ASCII, a space at the start.
UNEVEN = (r"[ \t-\r]( |$)|^ |[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"  # without İ: in lower case it ends with a mark that joins the punctuation
#: White space with a run of letters that ASCII punctuation, white space or the text's end
#: follows, or with all up to the next white space.  Tokens never cross these borders.
PIECE = re.compile(rf"[ \t-\r]*(?:[{LETTERS}]+(?=[\0-@\[-`{{-\x7f]|$)|[^ \t-\r]+)|[ \t-\r]+")
#: The same border inside a word: a run of letters and what follows it.
PARTS = rf"^(?P<stem>[{LETTERS}]+)(?P<rest>$|[\x00-@\[-`{{-\x7f](?s:.*)$)"
REMEMBERED = 300_000  # words, beside those of the last batch
PIECES = 50_000  # pieces remembered; as many older ones are kept beside them
BATCH = 1000  # texts encoded at a time
_ENCODERS: dict[str, "Encoder"] = {}


class Encoder:
    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uneven = "|".join([UNEVEN, *map(re.escape, self.special)])
        self.suffix = self.tokenizer.model.end_of_word_suffix
        tokens = self.tokenizer.get_vocab()
        self.border = np.zeros(max(tokens.values()) + 1, bool)  # tokens that end a word, or else those that start one
        self.border[[i for t, i in tokens.items() if (t.endswith(self.suffix) if self.suffix else t.startswith("Ġ"))]] = True
        self.known: dict[str, bytes] = {}  # pieces
        self.older: dict[str, bytes] = {}
        self.met = pa.array([""], pa.large_string())  # words that follow a space
        self.met_ids = id_lists([b""])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def piece(self, piece: str) -> bytes:
        if (ids := self.known.get(piece)) is None:
            if len(self.known) >= PIECES:  # forget what was not used since the last time
                self.known, self.older = {}, self.known
            ids = self.known[piece] = self.older.get(piece) or self.encode(piece).tobytes()
        return ids

    def text(self, text: str) -> bytes:
        """Ids of one text, encoded in pieces where that cannot change them."""
        if not text.isascii() and WIDE_SPACE.search(text) or any(t in text for t in self.special):
            return self.encode(text).tobytes()
        return b"".join(map(self.piece, PIECE.findall(text)))

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, list[str]]:
        """Each text's place among all words, these words, and what stands for each text's first word.

        That is the word itself, as no space is before it, or the whole text where it cannot be cut at
        spaces.  The last word of a text is always an empty one.
        """
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.fill_null(texts.cast(pa.large_string()), nothing)
        uneven = pc.match_substring_regex(texts, self.uneven)
        rows = pc.split_pattern(pc.binary_join_element_wise(pc.if_else(uneven, nothing, texts), nothing, space), " ")
        first = pc.if_else(uneven, texts, pc.list_element(rows, 0)).to_pylist() if len(rows) else []
        return rows.offsets.to_numpy(), rows.flatten().dictionary_encode(), first

    def runs(self, words: pa.Array) -> pa.LargeListArray:
        """Ids of runs of letters that follow a space, encoded as one text and told apart by their border tokens."""
        names = words.to_pylist()
        ids = self.encode("".join([f" {n}" for n in names]))
        at = np.flatnonzero(self.border[ids])
        ends = at + 1 if self.suffix else np.append(at, len(ids))[1:]
        if len(ends) != len(names):
            return id_lists([self.encode(f" {n}").tobytes() for n in names])
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids)

    def remember(self, words: pa.Array, ids: pa.LargeListArray) -> None:
        self.met, self.met_ids = pa.concat_arrays([self.met, words]), pa.concat_arrays([self.met_ids, ids])

    def places(self, words: pa.Array) -> np.ndarray:
        """Where ``met_ids`` holds the ids of distinct words that follow a space; new words are added."""
        found = pc.index_in(words, value_set=self.met)
        if len(self.met) > REMEMBERED:  # forget what this batch does not use
            used = pa.array(np.union1d(0, found.drop_null()))
            self.met, self.met_ids = self.met.take(used), self.met_ids.take(used)
            found = pc.index_in(words, value_set=self.met)
        places, new = _numbers(found), words.filter(found.is_null())
        if not len(new):
            return places
        parts = pc.extract_regex(new, PARTS)
        whole = pc.binary_join_element_wise(pa.scalar("", new.type), new, pa.scalar(" ", new.type))
        stems = pc.fill_null(pc.struct_field(parts, "stem"), "").dictionary_encode()
        rests = pc.coalesce(pc.struct_field(parts, "rest"), whole)
        found = pc.index_in(stems.dictionary, value_set=self.met)
        at, runs = _numbers(found), stems.dictionary.filter(found.is_null())
        at[at < 0] = len(self.met) + np.arange(len(runs))
        self.remember(runs, self.runs(runs))
        at = at[stems.indices.to_numpy()]
        longer = pc.not_equal(rests, "")
        rests, more = rests.filter(longer).dictionary_encode(), longer.to_numpy(zero_copy_only=False)
        pairs = np.stack([at[more], len(self.met) + rests.indices.to_numpy()], axis=1).ravel()
        ids = pa.concat_arrays([self.met_ids, id_lists([self.text(t) for t in rests.dictionary.to_pylist()])]).take(pa.array(pairs))
        at[more] = len(self.met) + np.arange(len(rests))
        self.remember(new.filter(longer), pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values))
        places[places < 0] = at
        return places

    def lengths(self, words: pa.Array) -> np.ndarray:
        """Number of ids of each of distinct words that follow a space."""
        places = self.places(words)
        return np.diff(self.met_ids.offsets.to_numpy())[places]

    def __call__(self, texts: pa.Array, end: int | None = None) -> pa.LargeListArray:
        """Ids of every text of an Arrow array (missing: empty), each followed by ``end`` if given."""
        starts, words, first = self.split(texts)
        places = self.places(words.dictionary)[words.indices.to_numpy()]
        places[starts[:-1]] = len(self.met) + np.arange(len(first))
        places[starts[1:] - 1] = len(self.met) + len(first)
        more = id_lists([*map(self.text, first), b"" if end is None else end.to_bytes(4, "little")])
        ids = pa.concat_arrays([self.met_ids, more]).take(pa.array(places))
        return pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[starts], ids.values)


def id_lists(ids: list[bytes]) -> pa.LargeListArray:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<u4"))


def _numbers(places: pa.Array) -> np.ndarray:
    """Places as a new array, -1 for missing ones."""
    return places.fill_null(-1).to_numpy().astype(np.int64)


def share_vocabulary(spark: SparkSession, path: str):
    """Broadcast a vocabulary file (a few MB) so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(vocabulary) -> Encoder:
    """This worker's encoder of a shared vocabulary."""
    if vocabulary.value not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.value] = Encoder(vocabulary.value)
    return _ENCODERS[vocabulary.value]


def default_vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
