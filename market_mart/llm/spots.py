"""Fingerprints of texts from the content words that follow common words.

Common words stand all over natural text, but hardly in menus and other boilerplate. Each
of them anchors a chain of the next content words; the set of chains is the fingerprint.
An edit changes only the chains around it, so the fingerprints of similar texts overlap.
"""

import math
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Common words of English, German, French and Spanish.
COMMON_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which will with you
    als auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht noch
    oder sich sie sind so um und von war wie wird zu zum zur
    au aux avec ce ces dans de du elle en est et il ils je la le les leur mais ne nous ou où par pas plus pour que qui
    sa se ses son sont sur un une vous
    al como con del el ella esta este la las lo los más no o para pero por se ser su sus una y ya
    """.split()
)
# Content words after which the next word is an anchor even if it isn't common.
LONGEST_GAP = 5
DIGITS = 8
# Fingerprints less alike than this are as good as unrelated: their likeness is 0.
LEAST_LIKENESS = 0.02
WORD = re.compile(r"\w+")


def text_fingerprint(text: str) -> str:
    """Hashes of every anchor with the two content words after it, each once; at the end there may be fewer words."""
    content, anchors, gap = [], [], LONGEST_GAP
    for word in WORD.findall(text.lower()):
        gap += 1
        if word in COMMON_WORDS:
            anchors.append((word, len(content)))
            gap = 0
        else:
            content.append(word)
            if gap > LONGEST_GAP:
                anchors.append((word, len(content)))
                gap = 0
    content += ["", ""]
    chains = {zlib.crc32(f"{word} {content[after]} {content[after + 1]}".encode()) for word, after in anchors}
    return np.array(sorted(chains), ">u4").tobytes().hex()


def length_class(n_chains: int) -> int:
    """Class of a set by its length. Sets two classes apart differ too much in length to be alike."""
    return math.floor(math.log(n_chains, 1 / LEAST_LIKENESS)) if n_chains else -2


def set_likeness(left: str, right: str) -> float:
    """Share of the chains of two fingerprints that both have, 0 below ``LEAST_LIKENESS``."""
    if left == right:
        return 1.0
    few, many = sorted((len(left) // DIGITS, len(right) // DIGITS))
    if length_class(many) - length_class(few) > 1 or few < LEAST_LIKENESS * many:
        return 0.0
    a, b = ({text[i : i + DIGITS] for i in range(0, len(text), DIGITS)} for text in (left, right))
    shared = len(a & b)
    share = shared / (few + many - shared)
    return share if share >= LEAST_LIKENESS else 0.0


@F.pandas_udf(T.StringType())
def fingerprints_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_fingerprint)


@F.pandas_udf(T.DoubleType())
def likeness_of(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([set_likeness(a, b) for a, b in zip(left, right)], dtype=float)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: eight hexadecimal digits per chain, sorted. Null and wordless texts have an empty one."""
    return fingerprints_of(F.coalesce(text, F.lit("")))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard likeness of two fingerprints, from 0 to 1. Equal ones have 1, also empty ones; null counts as empty."""
    return likeness_of(F.coalesce(left, F.lit("")), F.coalesce(right, F.lit("")))
