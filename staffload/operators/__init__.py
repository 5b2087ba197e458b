"""Report operators: DataFrame in, DataFrame out, all planned by Catalyst."""
