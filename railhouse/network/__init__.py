"""Graph analysis of the railway: journeys, reachability, centrality and delay propagation."""
