"""Readers: landed VCF lines, raw VCF files, records, exported and catalog tables."""
