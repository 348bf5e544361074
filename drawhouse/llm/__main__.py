from drawhouse.llm.cli import main

main()
