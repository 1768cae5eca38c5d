"""Readers and writers: VCF, GFF3, wide genotype CSV, plain CSV and stored tables."""
