"""Unoptimized pure-Python reference implementations of the operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def connected_components(texts, threshold_pct):
    """Map each id in ``{id: text}`` to the minimum id in its Jaccard similarity component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in texts}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_pct * (
            len(set_a) + len(set_b) - overlap
        ):
            low, high = sorted((roots[id_a], roots[id_b]))
            if low != high:
                roots = {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
    return roots


def compute_text_metrics(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_secret_spans(text):
    assignment = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment, lambda match: len(match[2]) >= 12),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 16),
    ]
    return sorted(_find_spans(text, rules), key=lambda span: span[1])


def find_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_card(match):
        rev_digits = extract_digits(match)[::-1]
        luhn_sum = sum(rev_digits[::2]) + sum(
            sum(divmod(2 * d, 10)) for d in rev_digits[1::2]
        )
        return 13 <= len(rev_digits) <= 19 and luhn_sum % 10 == 0

    def is_ip(match):
        return all(float(octet) <= 255 for octet in match[0].split("."))

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return _find_spans(text, rules)


def _find_spans(text, rules):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def tiles(item, document, min_match):
    """Run greedy string tiling, checking every pair of start positions for each tile."""
    item, document, matches = list(item), list(document), []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in (
                i for i, token in enumerate(document) if token == item[item_start]
            ):
                length = 0
                for a, b in zip(
                    item[item_start:], document[doc_start : doc_start + len(item)]
                ):
                    if a != b:
                        break
                    length += 1
                best = (item_start, doc_start, length) if length > best[2] else best
        item_start, doc_start, length = best
        if length < min_match:
            return sorted(matches)
        matches.append(best)
        item[item_start : item_start + length] = [object()] * length
        document[doc_start : doc_start + length] = [object()] * length


class KneserNey:
    """Interpolated modified Kneser-Ney smoothing, implemented from its recursive definition."""

    def __init__(self, ngrams, alphabet_size):
        self.alphabet, self.orders, counts = alphabet_size, {}, Counter(ngrams)
        while counts and (order := len(next(iter(counts)))):
            by_context = defaultdict(dict)
            for ngram, count in counts.items():
                by_context[ngram[:-1]][ngram[-1]] = count
            self.orders[order] = by_context, self._discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def _discounts(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram):
        if len(ngram) not in self.orders:
            return 1 / self.alphabet
        (by_context, discounts), backoff_prob = self.orders[
            len(ngram)
        ], self.probability(ngram[1:])
        if not (counts := by_context.get(ngram[:-1])):
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def log_probability(self, ngrams):
        return sum(math.log(self.probability(ngram)) for ngram in ngrams)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def remove_repeated_lines(texts, min_documents=2, min_length=10):
    """Deduplicate lines across ``{id: text}``; return ``{id: (text, n_lines, n_dropped)}``."""

    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    lines = {n: (text or "").split("\n") for n, text in texts.items()}
    ids_by_line = defaultdict(set)
    for doc_id in lines:
        for line in lines[doc_id]:
            ids_by_line[normalize(line)].add(doc_id)

    def deduplicate(doc_id):
        def should_keep(line):
            doc_ids = ids_by_line[normalize(line)]
            is_duplicate = (
                len(normalize(line)) >= min_length and len(doc_ids) >= min_documents
            )
            return not is_duplicate or doc_id == min(doc_ids)

        kept_lines = list(filter(should_keep, lines[doc_id]))
        return (
            "\n".join(kept_lines),
            len(lines[doc_id]),
            len(lines[doc_id]) - len(kept_lines),
        )

    return {doc_id: deduplicate(doc_id) for doc_id in texts}


def group_conversations(rows):
    """Group ``(id, turn, role, text)`` rows into ordered turns per conversation."""
    by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in by_conv.items()
    }


def trie_nodes(conversations):
    """Traverse the trie of ``{id: turns}`` and return statistics for each node."""
    nodes = []

    def visit(conv_ids, depth, parent, text):
        branches = defaultdict(list)
        for conv_id in conv_ids:
            branches[conversations[conv_id][depth : depth + 1]].append(conv_id)
        terminal_ids = ",".join(map(str, sorted(branches.pop((), []))))
        children = [
            visit(ids, depth + 1, min(conv_ids), turn[1])
            for (turn,), ids in branches.items()
        ]
        n_leaves = sum(child[0] for child in children) or 1
        words_saved = sum(child[1] for child in children) + (len(conv_ids) - 1) * len(
            split_words(text)
        )
        stats = len(conv_ids), len(children), n_leaves, words_saved
        nodes.append((min(conv_ids), depth, parent, *stats, sha256(terminal_ids)))
        return n_leaves, words_saved

    if conversations:
        visit(list(conversations), 0, None, "")
    return nodes


class ReferenceAligner:
    """Aligns two tokenizers by encoding whole texts and comparing token bytes."""

    def __init__(self, pair):
        self.a = Tokenizer.from_str(pair.byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pair.piece_model)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        non_printable = [byte for byte in range(256) if byte not in printable]
        self.byte_of = {chr(byte): byte for byte in printable}
        self.byte_of.update(
            (chr(code), byte) for code, byte in enumerate(non_printable, 256)
        )

    def align(self, text):
        """Return both token id lists and links as (index a, index b, whether token ends match)."""
        a = self.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = self.b.encode(text or "")
        a_bytes = [
            bytes(map(self.byte_of.get, self.a.id_to_token(token))) for token in a
        ]
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(n)
                else piece.replace("▁", " ").encode()
            )
            for n, piece in zip(b, map(self.b.id_to_piece, b))
        ]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            return [], [], []
        byte_to_token = (
            [n for n, token in enumerate(side) for _ in token]
            for side in (a_bytes, b_bytes)
        )
        links = set(zip(*byte_to_token))
        return (
            a,
            b,
            [(i, j, not {(i + 1, j), (i, j + 1)} & links) for i, j in sorted(links)],
        )

    def figures(self, texts):
        """Return alignment statistics for each document in ``{id: text}``.

        Each tuple holds both token counts, the numbers of groups, links and best links, the sum
        of the links' document frequencies, and the serialized groups.
        """
        aligned = {doc_id: self.align(text) for doc_id, text in texts.items()}
        pairs = {
            n: [(a[i], b[j]) for i, j, _ in links]
            for n, (a, b, links) in aligned.items()
        }
        counts = Counter(
            pair for doc_pairs in pairs.values() for pair in set(doc_pairs)
        )
        max_counts = {pair[0]: count for pair, count in reversed(counts.most_common())}

        def summarize(doc_id, a, b, links):
            boundaries = [(0, 0)] + [(i + 1, j + 1) for i, j, is_cut in links if is_cut]
            groups = [(a[i:k], b[j:m]) for (i, j), (k, m) in pairwise(boundaries)]
            text = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            )
            n_best_links = sum(
                counts[pair] == max_counts[pair[0]] for pair in pairs[doc_id]
            )
            count_sum = sum(map(counts.get, pairs[doc_id]))
            return (
                len(a),
                len(b),
                len(groups),
                len(links),
                n_best_links,
                count_sum,
                text,
            )

        return {
            doc_id: summarize(doc_id, *alignment)
            for doc_id, alignment in aligned.items()
        }
