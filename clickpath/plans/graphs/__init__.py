"""Graph analyses of pages, visits, cookies and traffic mediums."""

from clickpath.plans.graphs.flow import click_depth, page_rank
from clickpath.plans.graphs.identity import identity_clusters
from clickpath.plans.graphs.markov import markov_attribution
from clickpath.plans.graphs.navigation import navigation_trees

__all__ = [
    "click_depth",
    "identity_clusters",
    "markov_attribution",
    "navigation_trees",
    "page_rank",
]
