"""Plain Python reference implementations of the corpus operators. Documents are (id, text) pairs."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

import sentencepiece
from tokenizers import Tokenizer

from rosterlake.llm.vocabularies import get_tokenizer_path

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def build_shingle_set(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def compute_similarity_classes(docs, width, threshold_percent):
    """Return each document's id, shingle count, smallest id in its connected component and number of links."""
    shingle_ids = {}
    shingle_sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in build_shingle_set(text, width)
        }
        for _, text in docs
    ]
    components = [{row} for row in range(len(docs))]
    n_links = Counter()
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                n_links.update((a, b))
                if components[a] is not components[b]:
                    components[a] |= components[b]
                    for row in components[b]:
                        components[row] = components[a]
    return Counter(
        (
            doc_id,
            len(shingle_sets[row]),
            min((docs[member][0] for member in components[row]), key=rank),
            n_links[row],
        )
        for row, (doc_id, _) in enumerate(docs)
    )


def remove_repeated_spans(docs, width):
    """Remove spans seen in documents with smaller ids. Return each document's id, removed spans and remaining bytes."""
    seen_windows, results = set(), []
    for _, group in groupby(
        sorted(docs, key=lambda doc: rank(doc[0])), key=lambda doc: doc[0]
    ):
        group_windows = set()
        for doc_id, text in group:
            data = (text or "").encode()
            removal_mask = bytearray(len(data))
            for start in range(len(data) - width + 1):
                group_windows.add(window := data[start : start + width])
                if window in seen_windows:
                    removal_mask[start : start + width] = b"\1" * width
            spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
            results.append(
                (
                    doc_id,
                    spans,
                    bytes(
                        byte
                        for byte, is_removed in zip(data, removal_mask)
                        if not is_removed
                    ),
                )
            )
        seen_windows |= group_windows
    return results


def group_exact_duplicates(docs):
    """Return each document's id, its group's retained id, the group size, whether it is kept and its digest."""
    ids_by_digest = defaultdict(list)
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        ids_by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), position == 0, digest)
        for digest, ids in ids_by_digest.items()
        for position, doc_id in enumerate(ids)
    )
