"""Fast tokenization of whole texts with public subword vocabularies.

White space always ends a token of these vocabularies, so a text's tokens are its words' tokens
in a row. A batch's distinct words are tokenized once and looked up for every occurrence.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A character that is a token of its own between spaces; it marks where a word's tokens end.
MARK = "\x01"
#: Distinct words tokenized at a time.
TOGETHER = 2_000
#: A punctuation mark after a letter starts a new token anyway; as a word of its own, it leaves
#: fewer distinct words. Texts that may hold one of the vocabulary's special tokens are left as they are.
PUNCTUATED, SPECIAL = "([a-zA-ZÀ-ÖØ-öø-ÿ])([.,!?;:&%$*#|])", "<|"


class WordTokenizer:
    """Tokens of texts by the vocabulary file ``path``, a subword model that splits at white space."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        [self.mark] = self.model.encode(MARK, add_special_tokens=False).ids

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words' tokens in a row, and how many each word has."""
        tokens, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at in range(0, len(words), TOGETHER):
            part = words.slice(at, TOGETHER)
            if pc.any(pc.match_substring(part, MARK)).as_py():
                each = [np.array(self.model.encode(w, add_special_tokens=False).ids, np.uint32) for w in part.to_pylist()]
                tokens += each
                sizes.append(np.array([len(e) for e in each]))
                continue
            joined = f" {MARK} ".join(part.to_numpy(zero_copy_only=False))
            [got] = self.model.encode_batch_fast([f"{joined} {MARK}"], add_special_tokens=False)
            ids = np.array(got.ids, np.uint32)
            marks = ids == self.mark
            tokens.append(ids[~marks])
            sizes.append(np.diff(np.flatnonzero(marks), prepend=-1) - 1)
        return np.concatenate(tokens), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Every text's tokens; none for null."""
        texts = texts.cast(pa.large_string()).fill_null("")
        spaced = pc.replace_substring_regex(texts, PUNCTUATED, r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, SPECIAL), texts, spaced))
        coded = split.flatten().dictionary_encode()
        flat, sizes = self._tokenize(coded.dictionary)
        firsts = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[at]
        ends = np.r_[0, np.cumsum(lengths)]
        out = flat[np.repeat(firsts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [out[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
