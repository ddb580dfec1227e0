"""Word-cached encoding with a tokenizer file, for use inside Spark tasks."""

from __future__ import annotations

import os
from functools import cache

import numpy as np

# Words whose ids one worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
# Plain words that are encoded as one text; a call for each would take longer than its work.
JOINED_WORDS = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation, padding or threads beside the task's own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Ids of texts for a tokenizer that ignores case and never joins text across white space.

    Such a tokenizer encodes each word between spaces or line ends on its own, so
    every distinct word is encoded once and looked up afterwards. ``end_mark`` ends the last piece of each run of
    letters in the tokenizer's vocabulary.
    """

    def __init__(self, path: str, end_mark: str = "</w>"):
        self.tokenizer = load_tokenizer(path)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(end_mark)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.asarray(found.ids, dtype="<u4").tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Learn words of nothing but letters, many at a time."""
        for at in range(0, len(words), JOINED_WORDS):
            some = words[at:at + JOINED_WORDS]
            found, = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) != len(some):  # lower-casing may split a letter in two
                self._learn(some)
                continue
            joined, ends = ids.tobytes(), (4 * ends).tolist()
            self.known.update(zip(some, map(joined.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words, known = text.replace("\n", " ").split(" "), self.known
        new = {word for word in words if word not in known}
        if len(known) + 2 * len(new) > REMEMBERED_WORDS:
            known.clear()
            new = set(words)
        if new:
            # A full stop or comma after a letter is a piece of its own. In lower case, a letter may end in a sign that is none.
            stems = {word: word[:-1] for word in new if word[-1:] in (".", ",") and word[-2:-1].lower()[-1:].isalpha()}
            bare = {stems.get(word, word) for word in new}.difference(known) | {".", ","}
            letters = [word for word in bare if word.isalpha()]
            self._learn_letters(letters)
            self._learn(list(bare.difference(letters)))
            for word, stem in stems.items():
                known[word] = known[stem] + known[word[-1]]
        return b"".join(map(known.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, which keeps its words from task to task."""
    return WordEncoder(path)
