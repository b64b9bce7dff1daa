"""Writers and catalog steps: text and JSON exports, published files, tables."""
