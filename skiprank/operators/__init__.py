"""DataFrame operators. Each accepts inputs containing any number of queries."""
