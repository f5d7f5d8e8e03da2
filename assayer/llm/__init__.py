"""Training corpus preparation for language models.

Each module implements one operator over a table of documents, pages or chat turns; ``queries``
applies them to the tables in a data directory. The rest of the library does not depend on this
package.
"""
