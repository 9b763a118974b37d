"""Collaboration network analysis: pairs, teams, similar films and the graph of shared credits."""
