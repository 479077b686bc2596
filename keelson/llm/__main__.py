"""Entry point for running the corpus jobs with `python -m keelson.llm`."""

from keelson.llm.cli import main

if __name__ == "__main__":
    main()
