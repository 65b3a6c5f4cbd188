"""SQL expressions that extract top terms and labels from a topic model stored in a single row."""

TERMS_PER_TOPIC = 10
LABEL_SEPARATOR = "; "

# The non-null labels of a cell's `topics array<struct<topic_id, label, ...>>`, ordered by topic id.
CELL_LABELS = "coalesce(array_compact(sort_array(topics).label), array())"

DESCRIBED_TOPICS_TYPE = "array<struct<topic_id: int, top: array<struct<term_id: int, term: string, weight: double>>>>"
LABELLED_TOPICS_TYPE = (
    "array<struct<topic_id: int, terms: array<string>, label: string, weight: double>>"
)


def joined(labels: str) -> str:
    """Join an array of labels into the delimited string used in output files."""
    return f"array_join({labels}, '{LABEL_SEPARATOR}')"


def described_topics(n_terms: int = TERMS_PER_TOPIC) -> str:
    """Return topics ordered by id, each with its highest-weighted terms in `top`.

    The row must have `vocabulary array<string>` and `topics array<struct<topic_id, weights>>`,
    where `weights[i]` corresponds to `vocabulary[i]`. Ties are broken by lowest term id. Entries
    with a missing term or a null or NaN weight are skipped. The raw weights are sorted first to
    find a cutoff, which avoids building structs for the whole vocabulary.
    """
    cleaned_topics = """transform(topics, t -> struct(
        t.topic_id AS topic_id,
        transform(
            coalesce(t.weights, array()),
            (w, i) -> if(isnan(w) OR get(vocabulary, i) IS NULL, NULL, w)
        ) AS weights))"""
    with_cutoff = f"""transform({cleaned_topics}, t -> struct(
        t.topic_id AS topic_id,
        t.weights AS weights,
        coalesce(get(sort_array(t.weights, false), {n_terms - 1}), double('-inf')) AS cutoff))"""
    top_terms = f"""slice(sort_array(array_compact(transform(
        t.weights, (w, i) -> if(w >= t.cutoff, struct(-w AS lightness, i AS term_id), NULL)
    ))), 1, {n_terms})"""
    return f"""sort_array(transform({with_cutoff}, t -> struct(
        t.topic_id AS topic_id,
        transform({top_terms}, h -> struct(
            h.term_id AS term_id, vocabulary[h.term_id] AS term, -h.lightness AS weight
        )) AS top)))"""


def labelled_topics(topics: str) -> str:
    """Derive each topic's `terms`, `label` and label `weight` from `described_topics` output.

    Labels are assigned greedily in a fold: each topic gets its highest-weighted term not already
    used as a label. Label and weight are null if all of a topic's terms are already used.
    """
    unused_terms = (
        "filter(topic.top, c -> NOT exists(done, earlier -> earlier.label <=> c.term))"
    )
    return f"""aggregate(
        {topics},
        cast(array() AS {LABELLED_TOPICS_TYPE}),
        (done, topic) -> concat(done, transform(array(get({unused_terms}, 0)), choice -> struct(
            topic.topic_id AS topic_id,
            topic.top.term AS terms,
            choice.term AS label,
            choice.weight AS weight))))"""
