"""``python -m faregate.llm``: list the corpus jobs or run one."""

from faregate.llm import queries

JOBS = (
    queries.lattice_likelihood,
    queries.toxicity_scores,
    queries.document_languages,
    queries.token_counts,
    queries.repeated_passages,
    queries.embedding_neighbours,
    queries.near_duplicate_groups,
    queries.packed_sequences,
    queries.pseudonymised_documents,
    queries.benchmark_leaks,
)
