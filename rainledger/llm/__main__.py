import rainledger.llm
from rainledger.cli import build_parser, main
from rainledger.llm import jobs

if __name__ == "__main__":
    main(parser=build_parser(rainledger.llm, [jobs]))
