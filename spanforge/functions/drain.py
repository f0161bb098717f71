"""Drain-style clustering of masked log messages (He et al., ICWS 2017).

Messages reach this code already masked and de-duplicated by Spark, grouped
by (tenant, token count, leading tokens) -- the first levels of the Drain
parse tree -- so each call clusters the distinct message shapes of one tree
branch. Inside a branch a message joins the most similar cluster when the
share of equal tokens (wildcards not counted) reaches the similarity
threshold; differing positions of a cluster's template become ``<*>``. The
messages of a branch are processed in a fixed order (heaviest first, then by
text), so the result does not depend on partitioning.
"""

from __future__ import annotations

import pandas as pd

# Masks applied to log bodies before clustering, in this order, with the tag
# each match is replaced by (written as <tag>).
MASKS = [
    (r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", "uuid"),
    (r"\d+\.\d+\.\d+\.\d+", "ip"),
    (r"0x[0-9a-fA-F]+", "hex"),
    (r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", "email"),
]
WILDCARD = "<*>"
DEPTH = 4
SIMILARITY = 0.4
#: Leading tokens that messages of one branch share; the tree's other levels are its root, the length and the leaves.
PREFIX_TOKENS = DEPTH - 3


def sequence_similarity(template: list[str], tokens: list[str]) -> tuple[float, int]:
    equal = 0
    wild = 0
    for a, b in zip(template, tokens):
        if a == WILDCARD:
            wild += 1
        elif a == b:
            equal += 1
    return (equal / len(template) if template else 1.0), wild


def merge_template(template: list[str], tokens: list[str]) -> list[str]:
    return [a if a == b else WILDCARD for a, b in zip(template, tokens)]


def cluster_branch(messages: list[str], threshold: float = SIMILARITY) -> list[str]:
    """Template of each message of one branch, in input order."""
    clusters: list[list[str]] = []
    member: list[int] = []
    for text in messages:
        tokens = text.split(" ") if text else []
        best, best_sim, best_wild = -1, -1.0, -1
        for i, template in enumerate(clusters):
            sim, wild = sequence_similarity(template, tokens)
            if sim > best_sim or (sim == best_sim and wild > best_wild):
                best, best_sim, best_wild = i, sim, wild
        if best >= 0 and best_sim >= threshold:
            clusters[best] = merge_template(clusters[best], tokens)
            member.append(best)
        else:
            clusters.append(list(tokens))
            member.append(len(clusters) - 1)
    return [" ".join(clusters[i]) for i in member]


def cluster_one_branch(branch: pd.DataFrame) -> pd.DataFrame:
    """The shapes of one Drain branch (one tenant, token count and leading
    tokens), most frequent first, in; (OrgId, Masked, Template) rows out."""
    masked = branch["Masked"].tolist()
    return pd.DataFrame({"OrgId": branch["OrgId"].to_numpy(), "Masked": masked, "Template": cluster_branch(masked)})
