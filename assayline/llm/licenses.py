"""Detect licence notices using exact phrase matching and an exact set-containment join of text blocks with templates.

The join follows PPJoin (Xiao et al., 2008). Both methods use only built-in Spark functions.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import document_key, null_to_empty, text_fingerprint
from assayline.llm.frames import (
    constant_array,
    unique_column_name,
    let,
    create_local_dataframe,
    with_struct_fields,
)
from assayline.llm.words import WORD, extract_words
from assayline.sources.scratch import materialize

# Maps phrases to licence labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, text) pairs, where the text is a sentence from the licence or its standard notice.
TEMPLATES = (
    ("agpl-3", "Licensed under the GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    (
        "cc-by",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    (
        "cc-by-nc",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    (
        "cc-by-sa",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    ("lgpl-3", "Licensed under the GNU Lesser General Public License, version 3"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "Under the MIT License"),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# The template index is broadcast, so its total word count is capped.
MAX_TEMPLATE_WORDS = 20_000

# Split blocks at blank lines or at line breaks that end a sentence, so line-wrapped notices stay in one block.
BLOCK_END = r"[.!?][ \t\r]*\n|\n[ \t\r]*\n"

Templates = Sequence[tuple[str, str]]


def match_templates(
    documents_df: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return all (block, template) pairs where the block contains at least ``threshold`` of the template's words.

    The columns are ``doc_id``, the ``document`` key, the zero-based ``block`` and ``template`` indices, the ``label``,
    the ranks of the ``shared`` words and the ``containment``. Only distinct words count. Null texts have no blocks,
    templates without words match nothing, and duplicate rows produce duplicate matches.

    Words are ranked by ascending block frequency across the corpus. Any block with sufficient length and overlap must
    share a prefix word with the template's prefix, at an early enough position in both.
    """
    template_words = [set(_tokenize(text)) for _, text in templates]
    if not 0 < threshold <= 1 or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give a threshold above 0 and up to 1, and templates of up to {MAX_TEMPLATE_WORDS} words"
        )
    vocabulary = set().union(*template_words)
    blocks_df = materialize(_blocks(documents_df, sorted(vocabulary)))
    frequencies = dict(
        blocks_df.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    word_order = sorted(vocabulary, key=lambda word: (frequencies.get(word, 0), word))
    prefix_index = _build_prefix_index(templates, template_words, word_order, threshold)

    min_overlap = min((entry[-1] for entry in prefix_index), default=1)
    ranks = F.sort_array(
        F.transform(
            "words",
            lambda word: F.array_position(constant_array(word_order, "string"), word),
        )
    )
    prefix = F.slice("ranks", 1, F.size("ranks") - min_overlap + 1)
    probe_df = with_struct_fields(
        blocks_df.filter(F.size("words") >= min_overlap), F.struct(ranks.alias("ranks"))
    )
    schema = (
        "rank long, template int, label string, template_ranks array<long>, needed int"
    )
    return (
        probe_df.select(
            "doc_id",
            "document",
            "block",
            "ranks",
            F.posexplode(prefix).alias("position", "rank"),
        )
        .join(
            F.broadcast(
                create_local_dataframe(documents_df.sparkSession, prefix_index, schema)
            ),
            "rank",
        )
        # Apply the PPJoin length and positional filters.
        .filter(F.size("ranks") >= F.col("needed"))
        .filter(F.size("ranks") - F.col("position") >= F.col("needed"))
        .withColumn("shared", F.array_intersect("ranks", "template_ranks"))
        # Keep each pair only at its rarest shared word to deduplicate without a shuffle.
        .filter(
            (F.size("shared") >= F.col("needed"))
            & (F.array_min("shared") == F.col("rank"))
        )
        .withColumn("containment", F.size("shared") / F.size("template_ranks"))
        .select(
            "doc_id", "document", "block", "template", "label", "shared", "containment"
        )
    )


def scan_licenses(
    documents_df: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Templates = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each document's full text and add licence detection columns.

    - ``n_words`` and ``n_base``: the word count and the number of phrase matches
    - ``first_word`` and ``last_word``: zero-based start positions of the first and last phrase match; null if none
    - ``base_labels`` (phrases) and ``labels`` (phrases and templates): distinct, sorted and comma-separated
    - ``score``: the highest containment among templates that meet the threshold, or 0 if none do

    Related licences have similar wording, so a template match is dropped when a better match covers the same words of
    the block; ties are all kept. A null or empty text has no words and no labels. Results for different texts stay
    separate even when their ids are null or duplicated.
    """
    join_key = unique_column_name(documents_df, "document")
    match = F.struct("label", "shared", "containment")
    by_block = match_templates(documents_df, templates, threshold).groupBy(
        "document", "block"
    )
    best_matches_df = by_block.agg(F.collect_set(match).alias("matches")).select(
        "document", F.inline(_filter_best_matches(F.col("matches")))
    )
    template_labels_df = best_matches_df.groupBy(F.col("document").alias(join_key)).agg(
        F.collect_set("label").alias("labels"), F.max("containment").alias("score")
    )
    keyed_df = documents_df.drop("labels", "score").withColumn(
        join_key, document_key(text_fingerprint())
    )
    phrase_matches_df = with_struct_fields(
        keyed_df,
        let(
            extract_words(null_to_empty("text")),
            lambda words: _match_phrases(words, phrases),
        ),
    )
    labels = _join_labels(
        F.array_union("base_labels", F.coalesce("labels", "base_labels"))
    )
    output_cols = {
        "base_labels": _join_labels(F.col("base_labels")),
        "labels": labels,
        "score": F.nvl("score", F.lit(0)),
    }
    return (
        phrase_matches_df.join(template_labels_df, join_key, "left")
        .drop(join_key)
        .withColumns(output_cols)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(labels), ",")


def _blocks(documents_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Split documents into blocks, keeping only template vocabulary, since other words cannot add to an overlap."""
    keyed_df = documents_df.select(
        "doc_id", document_key(text_fingerprint()).alias("document"), "text"
    )
    word_sets = F.transform(
        F.split("text", BLOCK_END),
        lambda block: F.array_distinct(
            F.filter(extract_words(block), lambda word: word.isin(vocabulary))
        ),
    )
    blocks_df = keyed_df.select(
        "doc_id", "document", F.posexplode(word_sets).alias("block", "words")
    )
    return blocks_df.filter(F.size("words") > 0)


def _build_prefix_index(
    templates: Templates,
    template_words: list[set[str]],
    word_order: list[str],
    threshold: float,
) -> list[tuple]:
    """Index each template's prefix: the words at which enough of the template remains to reach the threshold."""
    word_to_rank = {word: rank for rank, word in enumerate(word_order, 1)}
    entries = []
    for template_idx, ((label, _), words) in enumerate(zip(templates, template_words)):
        ranks, min_overlap = sorted(map(word_to_rank.get, words)), math.ceil(
            round(threshold * len(words), 9)
        )
        entries += [
            (rank, template_idx, label, ranks, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    return entries


def _filter_best_matches(matches: Column) -> Column:
    def dominates(other: Column, match: Column) -> Column:
        is_better = (F.size(other.shared) > F.size(match.shared)) | (
            other.containment > match.containment
        )
        return is_better & (F.size(F.array_except(match.shared, other.shared)) == 0)

    return F.filter(
        matches, lambda match: ~F.exists(matches, lambda other: dominates(other, match))
    )


def _match_phrases(words: Column, phrases: Mapping[str, str]) -> Column:
    no_matches = F.array().cast("array<struct<start: bigint, label: string>>")

    def find_matches(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, idx: Column) -> Column:
            is_start = (word == phrase[0]) & (
                F.slice(words, idx + 1, len(phrase)) == F.lit(phrase)
            )
            return F.when(
                is_start,
                F.struct(idx.cast("long").alias("start"), F.lit(label).alias("label")),
            )

        is_candidate = F.array_contains(words, max(phrase, key=len))
        return F.when(
            is_candidate, F.array_compact(F.transform(words, match_at))
        ).otherwise(no_matches)

    return let(
        F.concat(
            no_matches,
            *[
                find_matches(_tokenize(phrase), label)
                for phrase, label in phrases.items()
                if _tokenize(phrase)
            ],
        ),
        lambda matches: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(matches).cast("long").alias("n_base"),
            F.array_min(matches.start).alias("first_word"),
            F.array_max(matches.start).alias("last_word"),
            F.array_distinct(matches.label).alias("base_labels"),
        ),
    )
