"""Brute-force reference implementations of text formulas that are hard to express in SQL."""

import math
from collections import Counter

import numpy as np
import regex

from tests.helpers import read_records

TOKEN_PATTERN = regex.compile(
    r"[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+|[,:][0-9][\p{L}\p{N}_]*)*"
)


def terms(text, stopwords=()):
    tokens = TOKEN_PATTERN.findall(text.lower().replace("'", ""))
    return [term for term in tokens if len(term) > 1 and term not in stopwords]


def split_lines(text):
    lines = regex.split(r"\r\n|\r|\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def load_stopwords(data_dir):
    return {row["word"] for row in read_records(data_dir, "stopwords")}


def load_news_terms(data_dir):
    files = read_records(data_dir, "news_files")
    stopwords = load_stopwords(data_dir)
    return {file["file_name"]: terms(file["text"], stopwords) for file in files}


def token_docs(data_dir):
    return {
        row["doc_id"]: [token for token in row["tokens"] or [] if token is not None]
        for row in read_records(data_dir, "token_docs")
    }


def unit_vectors(documents):
    """Compute L2-normalized TF-IDF vectors from a mapping of document keys to token lists."""
    doc_freq = Counter(term for tokens in documents.values() for term in set(tokens))
    vectors = {}
    for key, tokens in documents.items():
        weights = {
            term: (1 + math.log10(tf)) * math.log10(len(documents) / doc_freq[term])
            for term, tf in Counter(tokens).items()
        }
        norm = math.hypot(*weights.values()) or 1.0
        vectors[key] = {term: weight / norm for term, weight in weights.items()}
    return vectors


def cosine_matrix(documents):
    """Return the pairwise cosine similarity matrix in input order, with a zero diagonal."""
    vectors = list(unit_vectors(documents).values())
    term_index = {
        term: i
        for i, term in enumerate({term for vector in vectors for term in vector})
    }
    dense = np.zeros((len(vectors), len(term_index)))
    for row, vector in zip(dense, vectors):
        row[[term_index[term] for term in vector]] = list(vector.values())
    similarities = dense @ dense.T
    np.fill_diagonal(similarities, 0)
    return similarities


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
