"""Record sources: whole files split on literal separators, plain lines, byte-exact scans."""

from cellar.sources.records import read_records, read_source, read_text_files, split_records, with_offsets

__all__ = ["read_records", "read_source", "read_text_files", "split_records", "with_offsets"]
