from txnrisk.llm.cli import main

main()
