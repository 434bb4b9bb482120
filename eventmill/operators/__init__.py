"""DataFrame operators that Spark lacks, designed to tolerate data skew from hot keys."""
