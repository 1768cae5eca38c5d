"""DataFrame transformations for variants, genes, genotypes and visits."""
